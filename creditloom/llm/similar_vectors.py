"""Near-duplicate embedding detection using E8 lattice hashing and exact cosine similarity.

A dense group of vectors is never expanded into pairs:

1. Each vector is assigned to a *group* around the pivot of one of its cells. The pivot's *core*
   holds the vectors within half the threshold angle; by the triangle inequality they are all
   linked. Its *halo* holds the rest, up to 1.5 times the threshold angle.
2. Two groups form a candidate pair if a member of one probes the cell of a member of the other,
   and their centres are close enough for a link to be possible.
3. Candidate groups are compared block by block, and each task returns a link count and a component
   per vector rather than the full edge list.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import label_components, flatten_lists
from creditloom.llm.lattice import LatticeHash
from creditloom.llm.tiles import build_tiles
from creditloom.llm.vectors import (
    as_lists,
    as_matrix,
    normalize_rows,
    rescale_rows,
    select_valid_vectors,
)
from creditloom.operators.graph import components_of_pairs
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize, materialize_steps

_CELLS_PER_BATCH = 1 << 13
# Each extra block per table reduces collisions between unrelated vectors by about this factor.
_SELECTIVITY_PER_BLOCK = 50


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 4,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return ``vec_id, n_links, component_id, kept`` per distinct id.

    Pairs below the cosine ``threshold`` are never linked. A pair at the threshold is found with
    probability ``recall``, and closer pairs with higher probability. Each component is labelled
    with its smallest id, which is the one kept. Rows with the same id count as one vector. Vectors
    filtered out by :func:`creditloom.llm.vectors.select_valid_vectors` have no links and are kept.
    Other columns are ignored.
    """

    def build_result() -> DataFrame:
        vectors, dimension, n_vectors = select_valid_vectors(embeddings)
        n_blocks = max(3, math.ceil(math.log(n_vectors + 1, _SELECTIVITY_PER_BLOCK)))
        lattice = LatticeHash(dimension, threshold, recall, n_blocks, probes, seed)
        members = materialize(
            _assign_groups(vectors, dimension, lattice, threshold, block_size)
        )
        candidates = _find_candidate_pairs(members, dimension, lattice)
        pairs = _prune_distant_pairs(candidates, members, dimension, threshold)
        tile_matches = materialize(
            build_tiles(members, _group_key(), "vec_id", pairs, "vector").mapInArrow(
                partial(_compare_tiles, dimension, threshold),
                "vec_id bigint, links bigint, root bigint",
            )
        )
        core_members = members.filter(F.col("core") & (F.col("size") > 1))
        matches = tile_matches.union(
            core_members.select("vec_id", F.col("size") - 1, "centre")
        )
        link_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
        components = components_of_pairs(matches.select("vec_id", "root"))
        component_id = F.coalesce("component", "vec_id")
        return (
            embeddings.select(F.col("vec_id").cast("bigint"))
            .distinct()
            .join(link_counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(
                "vec_id",
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )

    return materialize_steps(embeddings.sparkSession, build_result)


def _group_key() -> Column:
    return F.struct("centre", "core", "blocks")


def _assign_groups(
    vectors: DataFrame,
    dimension: int,
    lattice: LatticeHash,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Add each vector's ``cells``, its group's ``centre, core, size, blocks`` and its ``angle``."""
    hashed = materialize(
        vectors.mapInArrow(
            partial(_add_cells, dimension, lattice),
            "vec_id bigint, vector array<double>, cells array<bigint>",
        )
    )
    cell_members = hashed.select("vec_id", F.explode("cells").alias("cell"))
    pivots = (
        cell_members.groupBy("cell")
        .agg(
            F.min_by("vec_id", F.xxhash64("vec_id")).alias("centre"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > 1)
    )
    candidates = adaptive_skew_join(cell_members, pivots, "cell").filter(
        F.col("vec_id") != F.col("centre")
    )
    centres = hashed.select(
        F.col("vec_id").alias("centre"), F.col("vector").alias("centre_vector")
    )
    similarities = (
        adaptive_skew_join(
            candidates.select("vec_id", "centre").distinct(), centres, "centre"
        )
        .join(hashed.drop("cells"), "vec_id")
        .select("vec_id", "centre", "vector", "centre_vector")
        .mapInArrow(
            partial(_compute_cosines, dimension),
            "vec_id bigint, centre bigint, cosine double",
        )
    )

    threshold_angle = math.acos(threshold)
    is_halo = F.col("cosine") < math.cos(threshold_angle / 2) + 1e-9
    sort_key = F.struct(is_halo.alias("halo"), F.xxhash64("centre"), "centre", "cosine")
    assignments = (
        similarities.filter(F.col("cosine") >= math.cos(1.5 * threshold_angle))
        .groupBy("vec_id")
        .agg(F.min(sort_key).alias("choice"))
    )
    members = hashed.join(materialize(assignments), "vec_id", "left").select(
        *hashed.columns,
        F.coalesce("choice.centre", "vec_id").alias("centre"),
        F.coalesce(~F.col("choice.halo"), F.lit(True)).alias("core"),
        F.acos(F.least("choice.cosine", F.lit(1.0))).alias("angle"),
    )
    group_sizes = members.groupBy("centre", "core").agg(
        F.count("*").alias("size"), F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return adaptive_skew_join(members, group_sizes, ["centre", "core"])


def _find_candidate_pairs(
    members: DataFrame, dimension: int, lattice: LatticeHash
) -> DataFrame:
    """Return the distinct group pairs to compare, as columns ``one`` and ``other``."""
    group_key = _group_key()
    cell_groups = members.select(
        F.explode("cells").alias("cell"), group_key.alias("host")
    ).distinct()
    probes = members.select("centre", "core", "blocks", "vector").mapInArrow(
        partial(_probe_cells, dimension, lattice),
        "centre bigint, core boolean, blocks bigint, cell bigint",
    )
    # Avoid a broadcast join: Spark's size estimates ignore the number of cells per vector.
    collisions = probes.join(cell_groups.hint("shuffle_hash"), "cell").filter(
        group_key != F.col("host")
    )
    pairs = collisions.select(F.least(group_key, "host"), F.greatest(group_key, "host"))
    halos = members.filter(~F.col("core") & (F.col("size") > 1))
    return (
        halos.select(group_key.alias("one"), group_key.alias("other"))
        .union(pairs)
        .distinct()
    )


def _prune_distant_pairs(
    pairs: DataFrame, members: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Drop group pairs that cannot contain a match, using the triangle inequality.

    Without this, a large group would be replicated for every unrelated vector in one of its cells.
    """
    radii = members.groupBy("centre", _group_key().alias("group")).agg(
        F.max("angle").alias("radius")
    )
    centres = members.select(F.col("vec_id").alias("centre"), "vector")
    bounding_balls = radii.join(centres, "centre").select("group", "radius", "vector")
    for side in ("one", "other"):
        pairs = adaptive_skew_join(
            pairs, bounding_balls.toDF(side, f"{side}_radius", f"{side}_centre"), side
        )
    max_angle = (
        F.col("one_radius") + F.col("other_radius") + math.acos(threshold) + 1e-6
    )
    centre_pairs = pairs.select(
        "one", "other", max_angle.alias("reach"), "one_centre", "other_centre"
    )
    schema = centre_pairs.schema[:-2].add("cosine", "double")
    similarities = centre_pairs.mapInArrow(partial(_compute_cosines, dimension), schema)
    is_near = F.col("cosine") >= F.cos(F.least("reach", F.pi())) - 1e-12
    return similarities.filter(is_near).select("one", "other")


def _slices(
    batches: Iterable[pa.RecordBatch], lattice: LatticeHash
) -> Iterator[pa.RecordBatch]:
    size = max(_CELLS_PER_BATCH // lattice.tables, 1)
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _add_cells(
    dimension: int, lattice: LatticeHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, lattice):
        cells = lattice.own_cells(normalize_rows(as_matrix(batch["vector"], dimension)))
        yield batch.append_column("cells", as_lists(cells))


def _probe_cells(
    dimension: int, lattice: LatticeHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, lattice):
        cells = lattice.probed_cells(
            normalize_rows(as_matrix(batch["vector"], dimension))
        )
        groups = batch.drop_columns("vector").take(
            np.arange(len(batch)).repeat(cells.shape[1])
        )
        probes = pa.table(groups.append_column("cell", pa.array(cells.ravel())))
        distinct_probes = probes.group_by(
            probes.column_names, use_threads=False
        ).aggregate([])
        yield from distinct_probes.to_batches()


def _compute_cosines(
    dimension: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the two trailing vector columns with their ``cosine`` similarity."""
    for batch in batches:
        left, right = (
            normalize_rows(as_matrix(column, dimension))
            for column in batch.columns[-2:]
        )
        cosines = pa.array(np.einsum("ij,ij->i", left, right))
        yield batch.select(batch.column_names[:-2]).append_column("cosine", cosines)


def _compare_tiles(
    dimension: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_blocks(blocks: pa.Array) -> tuple[np.ndarray, ...]:
        members, bounds = flatten_lists(blocks)
        vectors, norms = rescale_rows(as_matrix(members.field("vector"), dimension))
        return members.field("vec_id").to_numpy(), vectors, norms, bounds

    for batch in batches:
        left_ids, left_vectors, left_norms, left_bounds = unpack_blocks(batch["one"])
        right_ids, right_vectors, right_norms, right_bounds = unpack_blocks(
            batch["other"]
        )
        same_block = batch["same"].to_numpy(zero_copy_only=False)

        # Most tiles are 1x1, so compare those in a single vectorized operation.
        is_single = (np.diff(left_bounds) == 1) & (np.diff(right_bounds) == 1)
        rows = left_bounds[:-1][is_single & ~same_block]
        columns = right_bounds[:-1][is_single & ~same_block]
        dot_products = np.einsum("ij,ij->i", left_vectors[rows], right_vectors[columns])
        is_match = dot_products / (left_norms[rows] * right_norms[columns]) >= threshold
        results = [
            _summarize_edges(left_ids[rows[is_match]], right_ids[columns[is_match]])
        ]

        for tile in np.flatnonzero(~is_single):
            rows = slice(*left_bounds[tile : tile + 2])
            columns = slice(*right_bounds[tile : tile + 2])
            dot_products = left_vectors[rows] @ right_vectors[columns].T
            is_match = (
                dot_products / np.outer(left_norms[rows], right_norms[columns])
                >= threshold
            )
            left_idx, right_idx = np.nonzero(
                np.triu(is_match, 1) if same_block[tile] else is_match
            )
            if len(left_idx):
                results.append(
                    _summarize_edges(
                        left_ids[rows][left_idx], right_ids[columns][right_idx]
                    )
                )
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["vec_id", "links", "root"]
        )


def _summarize_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's id, its degree, and the smallest id in its connected component."""
    ids, edges, degrees = np.unique([src, dst], return_inverse=True, return_counts=True)
    return np.array([ids, degrees, ids[label_components(len(ids), edges)]], np.int64)
