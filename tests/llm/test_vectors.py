"""Test lattice hashing and learned partitions against brute-force NumPy implementations."""

from collections import Counter

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.lattice import LatticeHash, e8_roots, nearest_e8
from creditloom.llm.neighbours import NeighbourIndex
from creditloom.llm.partitions import (
    Router,
    partition_graph,
    build_knn_graph,
    refine_partitions,
)
from creditloom.llm.similar_vectors import near_duplicate_vectors
from creditloom.llm.vectors import normalize_rows
from creditloom.sources.tables import table_path
from tests.llm.corpora import (
    as_if_large,
    collect_concurrently,
    embeddings,
    invalid_vectors,
)

DIMENSION = 32


def make_cluster(rng, size, spread):
    return rng.normal(size=DIMENSION) + spread * rng.normal(size=(size, DIMENSION))


def make_synthetic_vectors():
    """Generate duplicates, tight and loose clusters, a chain along a circle and unrelated vectors."""
    rng = np.random.default_rng(0)
    angles = np.arange(20)[:, None] * 0.25
    chain = (
        np.cos(angles) * np.eye(DIMENSION)[0] + np.sin(angles) * np.eye(DIMENSION)[1]
    )
    clusters = [
        make_cluster(rng, size, spread)
        for size, spread in [(300, 0.05), (200, 0.3), (400, 99)]
    ]
    distinct = np.concatenate([*clusters, chain])
    return np.concatenate(
        [make_cluster(rng, 80, 0), distinct * rng.uniform(0.5, 2, (len(distinct), 1))]
    )


VECTORS = make_synthetic_vectors()
ROWS = [
    *enumerate(VECTORS.tolist()),
    (5, VECTORS[5].tolist()),
    *invalid_vectors(DIMENSION),
]
EXTREME_VECTORS = [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [1e-300, -1e-300])]


def exact_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
    ranked_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(ranked_ids[:k], 1)
    ]


def recall(retrieved, vectors):
    ground_truth = [
        exact_neighbours(vectors, query_id, 20)
        for query_id in range(0, len(vectors), 20)
    ]
    expected = {
        (query_id, vec_id, score)
        for top_k in ground_truth
        for query_id, _, vec_id, score in top_k
    }
    assert len(retrieved) == len(expected)
    return sum(
        (row.query_id, row.vec_id, row.score) in expected for row in retrieved
    ) / len(expected)


@pytest.fixture(scope="module")
def results(spark, large_sample):
    edge_case_df = embeddings(as_if_large(spark), ROWS)
    empty_df = embeddings(spark, [])
    small_df = embeddings(spark, ROWS[500:503])

    def search(
        df, query_filter="vec_id % 20 = 0 OR NOT coalesce(vec_id > 0, false)", **options
    ):
        return NeighbourIndex(df).search(df.filter(query_filter), 20, **options)

    jobs = {
        "duplicates": lambda: near_duplicate_vectors(
            edge_case_df, recall=1 - 1e-6, block_size=40
        ),
        "extremes": lambda: near_duplicate_vectors(embeddings(spark, EXTREME_VECTORS)),
        "no duplicates": lambda: near_duplicate_vectors(empty_df),
        "exact search": lambda: search(edge_case_df, recall=1, block_size=16),
        "search": lambda: search(edge_case_df),
        "few": lambda: search(small_df),
        "no queries": lambda: search(small_df, "false"),
        "no search": lambda: search(empty_df),
        "sample": lambda: spark.read.parquet(
            table_path(large_sample, "embeddings")
        ).sort("vec_id"),
        "sample search": lambda: queries.nearest_neighbours(spark, large_sample),
    }
    return collect_concurrently(spark, jobs)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest, roots = nearest_e8(points), e8_roots()
    assert len(roots) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all()
    assert ((nearest - nearest[:, :1]) % 1 == 0).all()
    assert ((points - nearest) @ roots.T).max() <= 1


def test_lattice_hash_meets_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    anchors, unrelated = (normalize_rows(rng.normal(size=(1500, 64))) for _ in range(2))
    orthogonal = normalize_rows(
        unrelated - (unrelated * anchors).sum(axis=1, keepdims=True) * anchors
    )
    lattice = LatticeHash(64, cosine=0.9, recall=0.99, blocks=3, probes=4, seed=0)

    def compute_collision_rate(candidates):
        collided = np.zeros(len(anchors), bool)
        for query_vectors, indexed_vectors in (anchors, candidates), (
            candidates,
            anchors,
        ):
            probed_cells = lattice.probed_cells(query_vectors)
            indexed_cells = lattice.own_cells(indexed_vectors)
            collided |= (probed_cells[:, :, None] == indexed_cells[:, None]).any(
                axis=(1, 2)
            )
        return collided.mean()

    assert compute_collision_rate(0.9 * anchors + 0.19**0.5 * orthogonal) > 0.975
    assert compute_collision_rate(unrelated) < 0.003
    assert (
        lattice.tables
        < LatticeHash(64, 0.9, 0.99, blocks=3, probes=0, seed=0).tables / 2
    )


def test_degrees_and_connected_components_match_brute_force(results):
    adjacency = normalize_rows(VECTORS) @ normalize_rows(VECTORS).T >= 0.9
    components = np.arange(len(VECTORS))
    for _ in range(25):
        components = np.where(adjacency, components, len(VECTORS)).min(axis=1)
    expected = [
        (vec_id, num_matches - 1, component, vec_id == component)
        for vec_id, (num_matches, component) in enumerate(
            zip(adjacency.sum(axis=1), components, strict=True)
        )
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_vectors(DIMENSION)]
    assert Counter(results["duplicates"]) == Counter(expected)


def test_cosine_similarity_handles_extreme_magnitudes(results):
    assert sorted(results["extremes"]) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_partitions_are_balanced_and_colocate_neighbours():
    rng = np.random.default_rng(2)
    sample = np.concatenate([make_cluster(rng, 64, 0.4) for _ in range(16)])
    graph = build_knn_graph(sample)
    partition_ids = partition_graph(graph, 3, rng)
    assert np.bincount(partition_ids).tolist() == [128] * 8
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9
    routed_ids = Router.fit(sample[::2], levels=3, seed=0).scores(sample).argmax(axis=1)
    assert (routed_ids[graph] == routed_ids[:, None]).mean() > 0.9
    assert np.bincount(routed_ids).max() <= 192


def test_refinement_preserves_partition_sizes_and_reduces_edge_cut():
    rng = np.random.default_rng(3)
    graph = build_knn_graph(rng.normal(size=(2000, DIMENSION)))
    partition_ids = partition_graph(graph, 5, rng)
    refined_ids = refine_partitions(graph, partition_ids)
    assert np.bincount(refined_ids).tolist() == np.bincount(partition_ids).tolist()
    assert (refined_ids[graph] == refined_ids[:, None]).sum() > 1.1 * (
        partition_ids[graph] == partition_ids[:, None]
    ).sum()


def test_index_subpartitions_tables_too_large_for_one_router(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([make_cluster(rng, 100, 0.3) for _ in range(160)])
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    # This sample size limits each router to 16 partitions.
    index = NeighbourIndex(embeddings_df, sample_size=512)
    assert np.count_nonzero(index.sizes) > 24
    assert index.sizes.sum() == len(vectors)
    assert index.recall_by_probes(queries_df, 20)[3] >= 0.97

    retrieved = {
        (row.query_id, row.vec_id) for row in index.search(queries_df, 20).collect()
    }
    ground_truth = [
        row
        for query_id in range(0, 16_000, 100)
        for row in exact_neighbours(vectors, query_id, 20)
    ]
    assert (
        np.mean(
            [(query_id, vec_id) in retrieved for query_id, _, vec_id, _ in ground_truth]
        )
        >= 0.95
    )


def test_full_recall_returns_exact_ranking_with_ties_broken_by_lowest_id(results):
    query_ids = range(0, len(VECTORS), 20)
    expected = [
        row for query_id in query_ids for row in exact_neighbours(VECTORS, query_id, 20)
    ]
    assert sorted(results["exact search"]) == expected


def test_default_search_has_high_recall(results):
    sample = np.array([row.embedding for row in results["sample"]])
    assert recall(results["search"], VECTORS) >= 0.95
    assert recall(results["sample search"], sample) >= 0.95


def test_returns_all_candidates_when_fewer_than_k(results):
    assert sorted(row[:2] for row in results["few"]) == [(500, 1), (500, 2)]


def test_empty_input_returns_no_rows(results):
    assert (
        results["no duplicates"] == results["no queries"] == results["no search"] == []
    )
