"""Test graph, overlap, median and correlation operators against brute-force Python results."""

import random
import statistics
from collections import defaultdict
from itertools import combinations
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from creditloom.operators import distances
from creditloom.operators.correlation import pairwise_correlations
from creditloom.operators.distances import nearest_source
from creditloom.operators.frames import literal_frame, move_column, update_where
from creditloom.operators.graph import connected_components
from creditloom.operators.overlap import MAIN_GROUPS, overlap_terms
from creditloom.operators.quantiles import exact_median
from creditloom.storage.scratch import shared_folder
from tests.helpers import table

EDGE_SCHEMA = "node bigint, hub bigint"


def build_adjacency_map(links):
    nodes_by_hub = defaultdict(set)
    for node, hub in links:
        nodes_by_hub[hub].add(node)
    neighbours = defaultdict(set)
    for node, hub in links:
        neighbours[node] |= nodes_by_hub[hub]
    return neighbours


def search(links, sources):
    """Return each reachable node's nearest source and hop count using multi-source BFS."""
    neighbours = build_adjacency_map(links)
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {node: (source, hops) for node, source in frontier.items()}
        candidates = sorted(
            (frontier[node], dst) for node in frontier for dst in neighbours[node]
        )
        frontier = {
            dst: source for source, dst in reversed(candidates) if dst not in visited
        }
        hops += 1
    return visited


def make_chain_edges(nodes):
    return [(node, hub) for i, node in enumerate(nodes) for hub in (i, i + 1)]


def make_random_edges(seed, nodes, hubs, links):
    rng = random.Random(seed)
    return sorted(
        {(rng.randrange(-5, nodes), rng.randrange(hubs)) for _ in range(links)}
    )


def test_connected_components_are_labelled_by_min_node_id(spark):
    edges = make_random_edges(1, nodes=300, hubs=300, links=380)
    component_labels = {node: min(search(edges, [node])) for node, _ in edges}
    expected = [
        (node, label) for node, label in component_labels.items() if node != label
    ]
    assert (
        sorted(connected_components(literal_frame(spark, edges, EDGE_SCHEMA)).collect())
        == expected
    )


def test_nearest_source_on_long_chain_and_star_converges_quickly_and_removes_temp_files(
    spark,
):
    nodes = random.Random(2).sample(range(10**12), 2000)
    star_edges = [(node, -1) for node in [nodes[-1], *range(-12_000, 0)]]
    edges_df = literal_frame(
        spark, [*make_chain_edges(nodes), *star_edges], EDGE_SCHEMA
    )
    sources_df = literal_frame(spark, [(nodes[0],)], "node bigint")
    paths_before = set(Path(shared_folder(spark)).iterdir())
    with patch.object(distances, "_sweep", wraps=distances._sweep) as sweep_spy:
        result_df = nearest_source(edges_df, sources_df, block_links=8_500)
    expected = dict(zip(nodes, range(2000))) | dict.fromkeys(range(-12_000, 0), 2000)
    assert {row.node: row.hops for row in result_df.collect()} == expected
    assert sweep_spy.call_count < 40
    assert len(set(Path(shared_folder(spark)).iterdir()) - paths_before) == 1


@pytest.mark.parametrize("block_links", [10, 10_000])
def test_nearest_source_breaks_distance_ties_by_min_id(spark, block_links):
    edges = make_random_edges(3, nodes=150, hubs=120, links=230)
    sources = [*range(0, 150, 9), 1000]
    result_df = nearest_source(
        literal_frame(spark, edges, EDGE_SCHEMA),
        literal_frame(spark, [(node,) for node in sources], "node bigint"),
        block_links,
    )
    expected = [(node, *nearest) for node, nearest in search(edges, sources).items()]
    assert sorted(result_df.collect()) == sorted(expected)


def test_overlapping_groups_count_each_neighbour_once(spark):
    memberships = make_random_edges(4, nodes=60, hubs=90, links=330)
    neighbours = build_adjacency_map(memberships)
    assert any(
        sum(item == node for node, _ in memberships) > MAIN_GROUPS
        for item in neighbours
    )
    items = range(-5, 65)
    terms = overlap_terms(
        literal_frame(spark, [(item,) for item in items], "item bigint"),
        literal_frame(spark, memberships, "item bigint, group bigint"),
    )
    weights_df = (
        terms.formula.join(terms.members.withColumnRenamed("item", "other"), "term")
        .groupBy("item", "other")
        .agg(F.sum("sign").alias("weight"))
    )
    expected = [
        (item, other, 1)
        for item in items
        for other in sorted(neighbours[item] | {item})
    ]
    assert sorted(weights_df.filter("weight != 0").collect()) == expected


def test_large_shared_groups_avoid_pairwise_expansion(spark):
    items_df = spark.range(5000).toDF("item")
    group_ids = F.array(F.floor(F.col("item") / 2), *map(F.lit, range(-6, 0)))
    terms = overlap_terms(items_df, items_df.withColumn("group", F.explode(group_ids)))
    assert terms.formula.count() == 5000 * (2**MAIN_GROUPS - 1)


def test_term_count_stays_linear_when_minor_group_spans_two_large_clusters(spark):
    main_rows = [
        (item, 4 * (item % 2) + offset) for item in range(4000) for offset in range(4)
    ]
    minor_rows = [(item, 8) for item in range(1600)]
    memberships_df = literal_frame(
        spark, main_rows + minor_rows, "item bigint, group bigint"
    )
    terms = overlap_terms(spark.range(4000).toDF("item"), memberships_df)
    assert terms.formula.count() <= 4000 * 2**MAIN_GROUPS


@pytest.mark.parametrize("accuracy", [10, 100_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(5)
    sizes = (1, 2, 3, 4, 999, 3000)
    groups = {size: [rng.expovariate(1) for _ in range(size)] for size in sizes}
    groups[0] = [0.0] * 500 + [1.0] * 500
    groups[-1] = [0.0] * 900 + [1.0] * 101
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = literal_frame(spark, [*rows, (-2, None)], "key int, value double").repartition(
        4
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_median(df, ["key"], "value", accuracy).collect()) == expected


def test_update_where_skips_rows_with_null_condition(spark):
    df = table(spark, "amount int, limit int", "1,5\n2,\n3,0")
    updated_df = update_where(df, "amount", F.lit(9.7), F.col("limit") > 0)
    assert move_column(updated_df, "amount", after="limit").collect() == [
        (5, 9),
        (None, 2),
        (0, 3),
    ]


def test_correlations_drop_nulls_pairwise_and_are_stable_for_large_means(spark):
    rng = random.Random(0)

    def make_row():
        x, noise = rng.gauss(), rng.gauss()
        # The third column is constant wherever the fourth is non-null.
        values = (1e9 + x, x + noise, max(x, 0.1), noise if x < 0 else None, None)
        return tuple(None if rng.random() < 0.3 else value for value in values)

    rows = [make_row() for _ in range(3000)]
    columns = list("abcde")
    expected = {}
    for pair in combinations(range(4), 2):
        value_pairs = ([values[i] for i in pair] for values in rows)
        xs, ys = zip(
            *(values for values in value_pairs if None not in values), strict=True
        )
        pearson = None if pair == (2, 3) else statistics.correlation(xs, ys)
        expected[pair] = len(xs), pytest.approx(pearson, abs=1e-7)

    df = literal_frame(spark, rows, ", ".join(f"{name} double" for name in columns))
    actual = pairwise_correlations(df.repartitionByRange(5, "b"), columns).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
    assert pairwise_correlations(df.limit(0), columns).isEmpty()
