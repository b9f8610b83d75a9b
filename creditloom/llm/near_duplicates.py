"""Cluster near-duplicate texts by word edit distance, using Order MinHash and banded alignment.

Two texts match if they share an LSH key and their edit similarity meets the threshold. A cluster is
a connected component of the match graph. Buckets are never capped or expanded into all pairs:

1. Exact duplicates are merged, so only distinct texts are bucketed.
2. Each text is aligned with one pivot, which connects a group of near-duplicates at linear cost.
3. Some buckets still span several clusters, e.g. because of a shared passage. Their texts are
   grouped by their largest such bucket, and groups that share a bucket are compared block by block,
   so no pair is compared twice. A word-overlap bound prunes pairs before alignment. A large cluster
   forms its own groups, which are not compared with each other.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    label_components,
    owners,
    flatten_lists,
)
from creditloom.llm.sequences import (
    OrderMinHash,
    are_similar,
    min_required_matches,
    overlap_upper_bounds,
)
from creditloom.llm.texts import split_on_spaces, slice_text_batches, select_texts
from creditloom.llm.tiles import build_tiles
from creditloom.operators.graph import components_of_pairs, with_component
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize, materialize_steps

# Overhead added to each text's word count, which bounds the number of texts per block.
_TEXT_OVERHEAD = 32
_PAIRS_PER_BATCH = 4096
_MIXED = -1
_EDGE_SCHEMA = "one bigint, other bigint"


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    sketch: OrderMinHash = OrderMinHash(),
    block_words: int = 1 << 16,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id, kept`` for each input row.

    Texts are lowercased and split on whitespace. ``class_id`` is the smallest id in the cluster,
    and exactly one of its rows with that id is marked ``kept``. Null, empty and blank texts are
    duplicates of each other. Rows with null or duplicate ids each get their own result; null ids
    sort last. Other columns are ignored.
    """
    clusters = _assign_clusters(documents, threshold, sketch, block_words)
    return clusters.select("name.doc_id", "class_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    sketch: OrderMinHash = OrderMinHash(),
    block_words: int = 1 << 16,
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`cluster_near_duplicates`, with all columns."""
    representatives = _assign_clusters(
        documents, threshold, sketch, block_words
    ).filter("kept")
    return _join_documents(documents, representatives.select("name")).select(
        "document.*"
    )


def _row_key() -> Column:
    """Build a composite key from the id and text digest, since ids may be null or duplicated."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    )


def _join_documents(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Join one ``document`` struct to each row of ``row_keys``, which is unique on ``name``."""
    keyed_docs = documents.select(
        _row_key().alias("name"), F.struct("*").alias("document")
    )
    return keyed_docs.dropDuplicates(["name"]).join(row_keys, "name")


def _assign_clusters(
    documents: DataFrame, threshold: float, sketch: OrderMinHash, block_words: int
) -> DataFrame:
    def build_clusters() -> DataFrame:
        sketches = (
            select_texts(documents)
            .select(_row_key().alias("name"), "text")
            .mapInArrow(
                partial(_compute_lsh_keys, sketch),
                "name struct<doc_id bigint, digest binary>, size bigint, keys array<bigint>",
            )
        )
        rows = materialize(sketches.withColumn("row", F.monotonically_increasing_id()))
        sort_key = F.struct(F.isnull("name.doc_id").alias("unnamed"), "name", "row")
        distinct_texts = materialize(
            rows.groupBy("name.digest")
            .agg(
                F.min(sort_key).alias("claim"),
                *(F.first(c).alias(c) for c in ("size", "keys"))
            )
            .select("claim", "size", "keys", F.col("claim.row").alias("node"))
        )
        components = _find_components(
            select_texts(documents), distinct_texts, threshold, block_words
        )
        clustered = with_component(distinct_texts.select("node", "claim"), components)
        representatives = clustered.groupBy("component").agg(
            F.min("claim").alias("keeper")
        )
        digest_lookup = adaptive_skew_join(
            clustered, representatives, "component"
        ).select("claim.name.digest", "keeper")
        return adaptive_skew_join(
            rows.select("name", "row", "name.digest"), digest_lookup, "digest"
        ).select(
            "name",
            F.col("keeper.name.doc_id").alias("class_id"),
            (F.col("row") == F.col("keeper.row")).alias("kept"),
        )

    return materialize_steps(documents.sparkSession, build_clusters)


def _find_components(
    documents: DataFrame, distinct_texts: DataFrame, threshold: float, block_words: int
) -> DataFrame:
    bucket_entries = distinct_texts.select(
        "node", "size", F.explode("keys").alias("key")
    )
    shared_buckets = (
        bucket_entries.groupBy("key")
        .agg(
            F.count("*").alias("texts"),
            F.min_by("node", F.xxhash64("node")).alias("pivot"),
        )
        .filter(F.col("texts") > 1)
        .drop("texts")
    )
    candidates = materialize(adaptive_skew_join(bucket_entries, shared_buckets, "key"))

    pivot_counts = candidates.groupBy("node", "pivot").count()
    pivot_score = F.when(F.col("pivot") != F.col("node"), F.col("count")).otherwise(0)
    best_pivots = pivot_counts.groupBy("node").agg(
        F.max_by("pivot", pivot_score).alias("pivot")
    )
    candidate_rows = distinct_texts.select("node", "claim.name").join(
        best_pivots, "node"
    )
    word_hashes = materialize(
        _join_documents(documents, candidate_rows)
        .select("node", "pivot", "document.text")
        .mapInArrow(_hash_words, "node bigint, pivot bigint, words binary")
    )

    pivots = word_hashes.select(
        F.col("node").alias("pivot"), F.col("words").alias("pivot_words")
    )
    pivot_pairs = adaptive_skew_join(
        word_hashes.filter(F.col("node") != F.col("pivot")), pivots, "pivot"
    )
    components = components_of_pairs(
        pivot_pairs.mapInArrow(partial(_align_with_pivots, threshold), _EDGE_SCHEMA)
    )

    unresolved = materialize(
        _find_unresolved_texts(with_component(candidates, components), block_words)
    )
    if unresolved.isEmpty():
        return components
    tiles = _build_comparison_tiles(unresolved, word_hashes, block_words)
    bridging_edges = materialize(
        tiles.mapInArrow(partial(_align_in_tiles, threshold), _EDGE_SCHEMA)
    )
    return (
        components
        if bridging_edges.isEmpty()
        else components_of_pairs(components.union(bridging_edges))
    )


def _find_unresolved_texts(members: DataFrame, block_words: int) -> DataFrame:
    """Return texts in multi-component buckets, with those ``keys`` and the largest as ``home``."""
    mixed_buckets = (
        members.groupBy("key", "component")
        .agg(F.sum(F.col("size") + _TEXT_OVERHEAD).alias("weight"))
        .groupBy("key")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "component")).alias("most"),
        )
        .filter(F.col("total") > F.col("most.weight"))
    )
    component = F.col("component")
    largest = F.col("most")
    is_large = (component == largest["component"]) & (largest["weight"] > block_words)
    owner = F.when(is_large, component).otherwise(_MIXED).alias("owner")
    return (
        adaptive_skew_join(members, mixed_buckets, "key")
        .groupBy("node", "size", "component")
        .agg(
            F.max(F.struct("total", "key", owner)).alias("home"),
            F.array_agg("key").alias("keys"),
        )
    )


def _build_comparison_tiles(
    unresolved: DataFrame, word_hashes: DataFrame, block_words: int
) -> DataFrame:
    num_blocks = F.ceil(F.sum(F.col("size") + _TEXT_OVERHEAD) / block_words).alias(
        "blocks"
    )
    members = adaptive_skew_join(
        unresolved, unresolved.groupBy("home").agg(num_blocks), "home"
    )
    group = F.struct("home", "blocks")
    bucket_groups = members.select(F.explode("keys"), group).distinct()
    left_owner = F.col("one.home.owner")
    right_owner = F.col("other.home.owner")
    group_pairs = (
        bucket_groups.toDF("key", "one")
        .join(bucket_groups.toDF("key", "other").hint("merge"), "key")
        .filter(
            (F.col("one") <= F.col("other"))
            & ((left_owner == _MIXED) | (left_owner != right_owner))
        )
        .select("one", "other")
        .distinct()
    )
    return build_tiles(
        members.join(word_hashes, "node"),
        group,
        "node",
        group_pairs,
        "component",
        "keys",
        "words",
    )


def _get_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_spaces(pc.utf8_lower(texts))
    return words.hashes(), words.bounds


def _unpack_word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_byte_buffer(column)
    return data.view(np.uint32), bounds // 4


def _compute_lsh_keys(
    sketch: OrderMinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 1 << 18):
        word_hashes, bounds = _get_word_hashes(batch["text"])
        keys = sketch.keys(word_hashes, bounds).ravel().view(np.int64)
        key_bounds = np.arange(len(batch) + 1, dtype=np.int32) * sketch.tables
        key_lists = pa.ListArray.from_arrays(key_bounds, keys)
        yield pa.record_batch(
            {"name": batch["name"], "size": np.diff(bounds), "keys": key_lists}
        )


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        word_hashes, bounds = _get_word_hashes(batch["text"])
        packed = from_byte_buffer(
            word_hashes.astype(np.uint32), 4 * bounds, pa.binary()
        )
        yield batch.drop_columns("text").append_column("words", packed)


def _align_with_pivots(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequences = pa.concat_arrays([batch["words"], batch["pivot_words"]])
        is_match = are_similar(
            *_unpack_word_hashes(sequences),
            np.arange(len(sequences)).reshape(2, -1),
            threshold
        )
        yield pa.record_batch({"one": batch["node"], "other": batch["pivot"]}).filter(
            is_match
        )


def _align_in_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left, right, is_same_block in zip(
            batch["one"], batch["other"], batch["same"], strict=True
        ):
            texts = (
                left.values
                if is_same_block.as_py()
                else pa.concat_arrays([left.values, right.values])
            )
            edges.append(_find_bridging_edges(texts, len(left), len(right), threshold))
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["one", "other"])


def _find_bridging_edges(
    texts: pa.StructArray, num_left: int, num_right: int, threshold: float
) -> np.ndarray:
    """Match the first ``num_left`` texts to the last ``num_right`` and return component edges."""
    rows = slice(num_left)
    columns = slice(len(texts) - num_right, None)
    word_hashes, bounds = _unpack_word_hashes(texts.field("words"))
    component_ids, component_index = np.unique(
        texts.field("component").to_numpy(), return_inverse=True
    )
    min_matches = min_required_matches(np.diff(bounds), threshold).astype(np.float32)
    max_overlap = overlap_upper_bounds(word_hashes, bounds, rows, columns)
    is_candidate = (max_overlap >= min_matches[rows, None]) & (
        max_overlap >= min_matches[columns]
    )
    is_candidate &= component_index[rows, None] != component_index[columns]

    roots = np.arange(len(component_ids))
    if is_candidate.any():
        left, right = np.nonzero(
            is_candidate & _has_shared_key(texts.field("keys"), rows, columns)
        )
        pairs = np.array([left, right + columns.start])[:, left < right + columns.start]
        # Randomize the order so early matches merge components and prune most remaining pairs.
        pairs = np.random.default_rng(0).permutation(pairs, axis=1)
        while pairs.size:
            pair_batch, pairs = np.split(pairs, [_PAIRS_PER_BATCH], axis=1)
            matches = pair_batch[
                :, are_similar(word_hashes, bounds, pair_batch, threshold)
            ]
            roots = label_components(
                len(component_ids), roots[component_index[matches]]
            )[roots]
            pairs = pairs[:, np.not_equal(*roots[component_index[pairs]])]
    return np.array([component_ids, component_ids[roots]])[
        :, component_ids != component_ids[roots]
    ]


def _has_shared_key(key_lists: pa.Array, rows: slice, columns: slice) -> np.ndarray:
    keys, bounds = flatten_lists(key_lists)
    distinct_keys, key_index = np.unique(keys.to_numpy(), return_inverse=True)
    text_index = owners(bounds)
    # One bitmap per key, with a bit set for each text that has the key.
    key_bitmaps = np.zeros((len(distinct_keys), len(key_lists) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        key_bitmaps, (key_index, text_index // 8), np.uint8(128 >> text_index % 8)
    )
    collision_bitmaps = np.bitwise_or.reduceat(key_bitmaps[key_index], bounds[:-1])[
        rows
    ]
    return np.unpackbits(collision_bitmaps, axis=1, count=len(key_lists))[
        :, columns
    ].view(bool)
