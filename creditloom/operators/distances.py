"""Multi-source shortest paths in a bipartite graph of ``node, hub`` links, with no depth limit.

Each component's links are partitioned into blocks of bounded size. In each iteration, a task
propagates the known distances through its whole block, then blocks exchange results for their
shared vertices. Links that can no longer improve are pruned. Connected chunks of a block are
reassigned as a unit to co-locate them with an adjacent chunk, so the chunks of a long chain grow
geometrically and the search needs far fewer iterations than hops.
"""

import heapq
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.frames import filter_not_null, union_by_name
from creditloom.operators.graph import connected_components, with_component
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import (
    materialize,
    materialize_steps,
    iterate_until_converged,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENDPOINTS = ("node", "hub")
_CHUNKS_PER_BLOCK = 8
_MAX_CHUNKS_PER_VERTEX = 4

# The endpoint type ("node" or "hub") and its id.
Vertex = tuple[str, int]


def nearest_source(
    links: DataFrame, sources: DataFrame, block_links: int = 100_000
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    ``sources`` must be distinct. Ties are broken by the lowest source id. Each task holds about
    ``block_links`` links.
    """
    zero_path = F.struct(
        F.lit(0).cast("bigint").alias("steps"), F.col("node").alias("source")
    )
    seeds = sources.select("node", zero_path.alias("node_best"))
    iterations = count()

    def search() -> DataFrame:
        component_links = with_component(links, connected_components(links))
        initial_state = adaptive_skew_join(
            component_links, seeds, "node", "left"
        ).withColumns(
            {
                "hub_best": F.when(F.lit(False), F.col("node_best")),
                "node_links": F.lit(0).cast("bigint"),
                "hub_links": F.lit(0).cast("bigint"),
                "meeting": F.xxhash64("hub"),
                "improved": F.isnotnull("node_best"),
            }
        )
        final_state = iterate_until_converged(
            materialize(initial_state),
            lambda state: _sweep(state, next(iterations), block_links),
            "improved",
        )
        reached = union_by_name(
            [
                seeds,
                filter_not_null(final_state, "node_best").select("node", "node_best"),
            ]
        )
        best_path = F.min("node_best")
        return reached.groupBy("node").agg(
            best_path["source"].alias("source"),
            (best_path["steps"] / 2).cast("int").alias("hops"),
        )

    return materialize_steps(links.sparkSession, search)


def _sweep(state: DataFrame, number: int, block_links: int) -> DataFrame:
    """Relax the active links. Settled nodes are carried forward with a null ``component``."""
    links = filter_not_null(state, "component")
    improved_steps = F.when(
        F.col("improved"), F.least("node_best.steps", "hub_best.steps")
    )
    frontiers = links.groupBy("component").agg(
        F.min(improved_steps).alias("front"),
        F.ceil(F.count("*") / block_links).alias("blocks"),
    )
    joined_df = adaptive_skew_join(links, frontiers, "component")
    # Only distances beyond the frontier can still improve.
    is_active = F.isnotnull("front") & ~F.coalesce(
        (F.col("node_best.steps") <= F.col("front"))
        & (F.col("hub_best.steps") <= F.col("front")),
        F.lit(False),
    )
    active = joined_df.filter(is_active).withColumn(
        "meeting", F.pmod("meeting", "blocks")
    )
    active = active.drop("front", "blocks", "improved")

    def relax(block: pa.Table) -> pa.Table:
        return _relax_block(block, number, block_links // _CHUNKS_PER_BLOCK + 1)

    relaxed = materialize(
        active.groupBy("component", "meeting").applyInArrow(relax, active.schema)
    )
    settled = [
        state.filter(F.isnull("component")),
        filter_not_null(joined_df.filter(~is_active), "node_best"),
    ]
    return union_by_name(
        [
            _propagate_best_paths(relaxed),
            *(df.select("node", "node_best") for df in settled),
        ]
    )


def _propagate_best_paths(relaxed: DataFrame) -> DataFrame:
    """Update each link with its endpoints' degrees and best paths across all blocks."""
    links = relaxed.drop("node_links", "hub_links").withColumn("improved", F.lit(False))
    for side in _ENDPOINTS:
        path_col = f"{side}_best"
        best = F.col("best")
        degree = F.count("*").alias(f"{side}_links")
        vertex_stats = relaxed.groupBy(side).agg(F.min(path_col).alias("best"), degree)
        updates = {
            "improved": F.col("improved") | ~best.eqNullSafe(F.col(path_col)),
            path_col: best,
        }
        links = (
            adaptive_skew_join(links, vertex_stats, side)
            .withColumns(updates)
            .drop("best")
        )
    return links


def _relax_block(block: pa.Table, iteration: int, chunk_size: int) -> pa.Table:
    rows = block.sort_by([(side, "ascending") for side in _ENDPOINTS]).to_pylist()
    adjacency: dict[Vertex, list[dict]] = defaultdict(list)
    for row in rows:
        for side in _ENDPOINTS:
            adjacency[side, row[side]].append(row)

    for vertex, path in _shortest_paths(adjacency).items():
        for row in adjacency[vertex]:
            row[f"{vertex[0]}_best"] = path
    for chunk in _chunk_components(adjacency, chunk_size):
        partition_key = _chunk_partition_key(chunk, iteration)
        for row in chunk:
            row["meeting"] = partition_key
    return pa.Table.from_pylist(rows, block.schema)


def _shortest_paths(adjacency: dict[Vertex, list[dict]]) -> dict[Vertex, dict]:
    """Run Dijkstra's algorithm, seeded with all currently known paths."""
    seeds = (
        (links[0][f"{vertex[0]}_best"], vertex) for vertex, links in adjacency.items()
    )
    queue = sorted(
        (path["steps"], path["source"], vertex) for path, vertex in seeds if path
    )
    best_paths = {}
    while queue:
        steps, source, vertex = heapq.heappop(queue)
        if vertex not in best_paths:
            best_paths[vertex] = {"steps": steps, "source": source}
            for row in adjacency[vertex]:
                heapq.heappush(
                    queue, (steps + 1, source, _opposite_endpoint(row, vertex))
                )
    return best_paths


def _chunk_components(
    adjacency: dict[Vertex, list[dict]], size: int
) -> Iterator[list[dict]]:
    """Yield each component's links in depth-first order, in chunks of at most ``size``."""
    seen = set()
    for root in adjacency:
        links, stack = [], [root]
        while stack:
            vertex = stack.pop()
            if vertex not in seen:
                seen.add(vertex)
                new_links = [
                    row
                    for row in adjacency[vertex]
                    if _opposite_endpoint(row, vertex) not in seen
                ]
                links += new_links
                stack += (_opposite_endpoint(row, vertex) for row in new_links)
        yield from (links[start : start + size] for start in range(0, len(links), size))


def _chunk_partition_key(piece: list[dict], iteration: int) -> int:
    """Return the min-hash of the chunk's low-degree boundary vertices, salted by iteration.

    Falls back to hashing the chunk's first link if it has no such vertex.
    """
    local_degrees = Counter(
        ((side, row[side]), row[f"{side}_links"])
        for row in piece
        for side in _ENDPOINTS
    )
    boundary = [
        v
        for (v, degree), n in local_degrees.items()
        if n < degree <= _MAX_CHUNKS_PER_VERTEX
    ]
    fallback = piece[0]["node"], piece[0]["hub"]
    hashes = (
        blake2b(f"{iteration} {key}".encode(), digest_size=7)
        for key in boundary or [fallback]
    )
    return int.from_bytes(min(h.digest() for h in hashes))


def _opposite_endpoint(row: dict, vertex: Vertex) -> Vertex:
    return ("hub", row["hub"]) if vertex[0] == "node" else ("node", row["node"])
