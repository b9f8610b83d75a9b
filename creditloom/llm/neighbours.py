"""Approximate nearest neighbour search by inner product, over learned partitions.

Each vector is assigned to the partition that the router predicts as most probable. Each query
probes its most probable partitions and is scored exactly against their vectors. Partitions and
their queries are both split into blocks, so a skewed partition is spread across many tasks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import lengths_to_bounds, flatten_lists
from creditloom.llm.learning import sample_by_lowest_hash
from creditloom.llm.partitions import Router, RouterTree
from creditloom.llm.vectors import Vectors, as_matrix, select_valid_vectors
from creditloom.storage.scratch import materialize, scratch_scope

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROUTER_SCHEMA = "part bigint, first array<array<double>>, second array<array<double>>"
_SAMPLE_ROWS_PER_PARTITION = 32
_SCORES_PER_BATCH = 1 << 21

Block = tuple[np.ndarray, np.ndarray]
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class NeighbourIndex:
    """An index of a table's valid vectors, grouped into learned partitions.

    Rows and queries are filtered by :func:`creditloom.llm.vectors.select_valid_vectors`; other
    columns are ignored. The partition count grows with the square root of the row count. A router
    is trained on at most ``sample_size`` vectors and has at most one partition per 32 of them.
    Each oversized root partition gets its own branch router, fitted on an executor.
    """

    def __init__(self, embeddings: DataFrame, sample_size: int = 8192, seed: int = 0):
        vectors = select_valid_vectors(embeddings)
        partition_size = 3 * math.sqrt(max(vectors.size, 1))
        _, sample = _sample_vectors(vectors, sample_size, seed)
        root = _fit_router(sample, vectors.size / partition_size, seed)
        self._seed = seed
        self.router = RouterTree(
            root, _branches(vectors, root, partition_size, sample_size, seed)
        )
        self.rows = materialize(_assign_partitions(vectors.rows, self.router))
        self.sizes = _count_partition_rows(self.rows, self.router.partitions)

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.97, block_size: int = 1024
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the top ``k`` matches found per query.

        Queries have the same schema as the indexed rows and never match their own id. Each probes
        enough partitions to reach ``recall``, as estimated by :meth:`recall_by_probes`, and more if
        those hold fewer than ``k`` candidates. Ties go to the smaller id. Empty inputs return no
        rows.
        """
        probes = 1 + int(np.searchsorted(self.recall_by_probes(queries, k), recall))
        routed_df = materialize(
            select_valid_vectors(queries, self.router.dimension).rows.mapInArrow(
                partial(_route_queries, self.router, self.sizes, probes, k),
                "vec_id bigint, vector array<double>, parts array<bigint>",
            )
        ).select("vec_id", "vector", F.explode("parts").alias("part"))
        counts = {
            "rows": _count_partition_rows(routed_df, self.router.partitions),
            "columns": self.sizes,
        }
        block_counts = {
            name: np.maximum(-(-count // block_size), 1)
            for name, count in counts.items()
        }
        grid = pa.table({"part": np.arange(self.router.partitions), **block_counts})
        grid = F.broadcast(queries.sparkSession.createDataFrame(grid))

        query_blocks = _replicate_blocks(
            routed_df.join(grid, "part"), "rows", "columns"
        )
        index_blocks = _replicate_blocks(
            self.rows.join(grid, "part"), "columns", "rows"
        )
        query_blocks = query_blocks.toDF("part", "row", "column", "queries")
        index_blocks = index_blocks.toDF("part", "column", "row", "vectors")
        # Spark's size estimates ignore the rows added by explode, so neither side may be broadcast.
        block_pairs = query_blocks.join(
            index_blocks.hint("merge"), ["part", "row", "column"]
        )
        return _rank_top_k(
            block_pairs.mapInArrow(
                partial(_rerank, self.router.dimension, k), _MATCH_SCHEMA
            ),
            k,
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Estimate recall at ``k`` when probing each query's top 1, 2, ... partitions.

        Ground truth is a brute-force search of the whole index for up to ``max_queries`` queries.
        """
        query_sample = _sample_vectors(
            select_valid_vectors(queries, self.router.dimension),
            max_queries,
            self._seed + 1,
        )
        exact_df = _rank_top_k(
            self.rows.mapInArrow(
                partial(_brute_force_search, query_sample, k), _MATCH_SCHEMA
            ),
            k,
        )
        ground_truth = (
            self.rows.join(F.broadcast(exact_df), "vec_id")
            .select("query_id", "part")
            .toArrow()
        )
        if not ground_truth.num_rows:
            return np.ones(self.router.partitions)
        ids, vectors = query_sample
        partition_ranks = np.argsort(self.router.ranking(vectors), axis=1)
        probe_ranks = partition_ranks[
            np.searchsorted(ids, ground_truth["query_id"]),
            ground_truth["part"].to_numpy(),
        ]
        return np.bincount(
            probe_ranks, minlength=self.router.partitions
        ).cumsum() / len(probe_ranks)


def _fit_router(sample: np.ndarray, target_partitions: float, seed: int) -> Router:
    max_partitions = min(target_partitions, len(sample) / _SAMPLE_ROWS_PER_PARTITION)
    return Router.fit(sample, int(math.log2(max(max_partitions, 1))), seed)


@scratch_scope()
def _branches(
    vectors: Vectors, root: Router, partition_size: float, sample_size: int, seed: int
) -> dict[int, Router]:
    """Fit a router for each root partition estimated at twice ``partition_size`` or more."""
    uniform_hash = F.xxhash64(F.lit(seed + 2), "vec_id") / 2.0**64 + 0.5
    sample_rate = min(root.partitions * sample_size / max(vectors.size, 1), 1.0)
    sample_df = materialize(
        _assign_partitions(
            vectors.rows.filter(uniform_hash <= sample_rate), RouterTree(root, {})
        )
    )
    sizes = _count_partition_rows(sample_df, root.partitions) / sample_rate

    def fit_branch(group: pa.Table) -> pa.Table:
        sample = group.sort_by("vec_id")["vector"].combine_chunks()[:sample_size]
        part = group["part"][0].as_py()
        branch = _fit_router(
            as_matrix(sample, len(sample[0])), sizes[part] / partition_size, seed
        )
        layers = {name: [layer.tolist()] for name, layer in vars(branch).items()}
        return pa.table({"part": [part], **layers})

    estimated_size = F.get(F.lit(sizes), F.col("part").cast("int"))
    fitted = (
        sample_df.filter(
            (estimated_size >= 2 * partition_size)
            & (uniform_hash * estimated_size <= sample_size)
        )
        .groupBy("part")
        .applyInArrow(fit_branch, _ROUTER_SCHEMA)
        .toArrow()
    )
    layers = (
        (np.float32(layer.as_py()) for layer in fitted[name])
        for name in ("first", "second")
    )
    return dict(zip(fitted["part"].to_pylist(), map(Router, *layers), strict=True))


def _assign_partitions(df: DataFrame, router: RouterTree) -> DataFrame:
    schema = "vec_id bigint, vector array<double>, part bigint"
    return df.mapInArrow(partial(_assign_batch_partitions, router), schema)


def _count_partition_rows(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(num_partitions)])


def _sample_vectors(vectors: Vectors, sample_size: int, seed: int) -> Block:
    """Return the ids and vectors of a deterministic sample, sorted by id."""
    hashed_df = vectors.rows.withColumn("draw", F.xxhash64(F.lit(seed), "vec_id"))
    sample = (
        sample_by_lowest_hash(hashed_df, sample_size, vectors.size)
        .toArrow()
        .sort_by("vec_id")
    )
    matrix = as_matrix(sample["vector"].combine_chunks(), vectors.dimension)
    return sample["vec_id"].to_numpy(), matrix


def _replicate_blocks(
    df: DataFrame, num_blocks_col: str, num_replicas_col: str
) -> DataFrame:
    """Hash each partition's rows into blocks and emit each block once per replica index."""
    return (
        df.groupBy(
            "part",
            num_replicas_col,
            F.pmod(F.hash("vec_id"), num_blocks_col).alias("block"),
        )
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("members"))
        .select(
            "part",
            "block",
            F.explode(F.sequence(F.lit(0), F.col(num_replicas_col) - 1)),
            "members",
        )
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _assign_batch_partitions(
    router: RouterTree, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partition_ids = router.homes(as_matrix(batch["vector"], router.dimension))
        yield batch.append_column("part", pa.array(partition_ids))


def _route_queries(
    router: RouterTree,
    sizes: np.ndarray,
    probes: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_size = max(_SCORES_PER_BATCH // router.partitions, 1)
    for batch in (
        source[i : i + batch_size]
        for source in batches
        for i in range(0, len(source), batch_size)
    ):
        ranking = router.ranking(as_matrix(batch["vector"], router.dimension))
        ranked_sizes = sizes[ranking]
        is_needed = (np.arange(router.partitions) < probes) | (
            ranked_sizes.cumsum(axis=1) - ranked_sizes <= k
        )
        is_probed = is_needed & (ranked_sizes > 0)
        bounds = lengths_to_bounds(is_probed.sum(axis=1)).astype(np.int32)
        yield batch.append_column(
            "parts", pa.ListArray.from_arrays(bounds, ranking[is_probed])
        )


def _brute_force_search(
    queries: Block, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vec_id"].to_numpy(), as_matrix(
            batch["vector"], queries[1].shape[1]
        )
        yield _best([_find_top_k_matches(queries, vectors, k)], k)


def _rerank(
    dimension: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_blocks(lists: pa.Array) -> Iterator[Block]:
        records, bounds = flatten_lists(lists)
        ids = records.field("vec_id").to_numpy()
        vectors = as_matrix(records.field("vector"), dimension)
        return zip(
            np.split(ids, bounds[1:-1]), np.split(vectors, bounds[1:-1]), strict=True
        )

    for batch in batches:
        block_pairs = zip(
            unpack_blocks(batch["queries"]),
            unpack_blocks(batch["vectors"]),
            strict=True,
        )
        yield _best(
            [
                _find_top_k_matches(queries, vectors, k)
                for queries, vectors in block_pairs
            ],
            k,
        )


def _find_top_k_matches(queries: Block, candidates: Block, k: int) -> Matches:
    """Return the top ``k`` candidates for each query.

    Matrix multiplication may round identical vectors differently, so it is only used to shortlist
    candidates within a tolerance. These are rescored in a fixed summation order to keep ties exact.
    """
    (query_ids, query_vectors), (ids, vectors) = queries, candidates
    approx_scores = query_vectors @ vectors.T
    is_not_self = query_ids[:, None] != ids
    cutoff_rank = min(k + 1, len(ids))
    tolerance = 1e-12 * (np.abs(query_vectors) @ np.abs(vectors).max(axis=0))
    threshold = (
        np.partition(approx_scores, -cutoff_rank, axis=1)[:, -cutoff_rank] - tolerance
    )
    rows, columns = np.nonzero(is_not_self & ~(approx_scores < threshold[:, None]))
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(
        query_vectors.T.copy(), vectors.T.copy(), strict=True
    ):
        scores += query_values[rows] * candidate_values[columns]
    return _top_k_per_query((query_ids[rows], ids[columns], scores), k)


def _top_k_per_query(matches: Matches, k: int) -> Matches:
    query_ids, ids, scores = matches
    order = np.lexsort((ids, -scores, query_ids))
    sorted_query_ids = query_ids[order]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return query_ids[top_k], ids[top_k], scores[top_k]


def _best(block_matches: list[Matches], k: int) -> pa.RecordBatch:
    merged = _top_k_per_query(
        tuple(map(np.concatenate, zip(*block_matches, strict=True))), k
    )
    return pa.record_batch(list(merged), ["query_id", "vec_id", "score"])
