"""Test mix targets against iterative redistribution, and quotas against Sainte-Lague allocation."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from creditloom.llm import queries
from creditloom.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_shard_quotas,
)
from creditloom.operators.frames import literal_frame
from tests.llm.corpora import (
    as_if_large,
    collect_concurrently,
    documents,
    random_text,
    with_edge_case_rows,
)

RNG = random.Random(0)
SOURCES = ["B", "a", "b", "tiny", "\uffee", "😀", None]
ROWS = [
    (doc_id, text, RNG.choices(SOURCES, [2, 1, 9, 0, 4, 3, 3])[0])
    for doc_id, text in with_edge_case_rows(
        [random_text(RNG, RNG.randrange(80)) for _ in range(300)]
    )
] + [
    (900, "two words", "tiny"),
    (901, random_text(RNG, 3000), "b"),
    *[(902, "same row", "a")] * 100,
]
RECIPE = replace(
    queries.MIX_CONFIG, max_block_words=16, min_blocks=1, blocks_per_shard=200
)
ALLOCATION_INPUTS = [
    (0, 53000.0, 9000),
    (1, 24000.0, 9000),
    (2, 24000.0, 9000),
    (3, 9000.0, 7),
    (4, 0.0, 9),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def redistribute_budget(sizes, weights, budget):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 2 * sizes[source]
            for source in remaining
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def taken(row):
    return sum(span.words for span in row.spans)


def totals(rows, value_fn):
    sums = Counter()
    for row in rows:
        sums[row.source] += value_fn(row)
    return sums


@pytest.fixture(scope="module")
def results(spark, small_sample):
    edge_case_df = documents(as_if_large(spark), ROWS, ", source string")
    repartitioned_df = documents(spark, ROWS[::-1], ", source string").repartition(3)
    sources_df = literal_frame(
        spark, ALLOCATION_INPUTS, "source_rank bigint, target double, supply bigint"
    )
    jobs = {
        "plan": lambda: plan_mix(edge_case_df, RECIPE),
        "mixed": lambda: mix_documents(repartitioned_df, RECIPE),
        "other seed": lambda: plan_mix(repartitioned_df, replace(RECIPE, seed=1)),
        "by name": lambda: plan_mix(
            repartitioned_df, MixConfig({"b": 1, None: 1}, budget_share=0.1)
        ),
        "no words": lambda: plan_mix(
            repartitioned_df.filter("coalesce(text, '') = ''"), RECIPE
        ),
        "empty": lambda: mix_documents(documents(spark, [], ", source string"), RECIPE),
        "quotas": lambda: compute_shard_quotas(
            sources_df, blocks=9001, blocks_per_shard=250
        ),
        "sample": lambda: queries.source_mix(spark, small_sample),
    }
    return collect_concurrently(spark, jobs)


def test_shard_quotas_match_sequential_allocation(results):
    allocated = Counter()
    quotas = Counter()
    first_blocks = {}
    for block in range(9001):
        candidates = [
            (rank, target)
            for rank, target, supply in ALLOCATION_INPUTS
            if allocated[rank] < supply
        ]
        _, selected = min(
            (-target / (2 * allocated[rank] + 1), rank) for rank, target in candidates
        )
        first_blocks.setdefault((block // 250, selected), allocated[selected])
        quotas[block // 250, selected] += 1
        allocated[selected] += 1
    assert sorted(results["quotas"]) == sorted(
        (*key, quotas[key], first_blocks[key]) for key in quotas
    )


def test_targets_are_proportional_to_weights_until_capped(results):
    plan = results["plan"]
    assert Counter(row[:3] for row in plan) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in ROWS
    )
    sizes = totals(plan, lambda row: row.size)
    targets = redistribute_budget(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5 * sizes.total()
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert (
        1 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    assert totals(plan, taken) == pytest.approx(targets, abs=RECIPE.max_block_words)
    assert totals(plan, taken)["tiny"] == 4


def test_samples_evenly_and_truncates_at_most_one_document_per_source(results):
    for source in SOURCES:
        source_rows = [
            row for row in results["plan"] if row.size and row.source == source
        ]
        epochs = [taken(row) / row.size for row in source_rows]
        assert max(epochs) <= min(min(epochs) + 1, 2)
        assert sum(epoch_count % 1 > 0 for epoch_count in epochs) <= 1


def test_full_shards_have_same_source_proportions(results):
    spans = [(row.source, span) for row in results["plan"] for span in row.spans]
    targets = {row.source: row.target for row in results["plan"]}
    expected = {
        source: 200 * 16 * target / sum(targets.values())
        for source, target in targets.items()
    }
    for shard in range(max(span.shard for _, span in spans)):
        word_counts = dict.fromkeys(targets, 0)
        for source, span in spans:
            word_counts[source] += span.words * (span.shard == shard)
        assert word_counts == pytest.approx(expected, abs=2 * 16)


def test_mix_matches_plan_regardless_of_partitioning(results):
    mixed = results["mixed"]
    planned = Counter(
        (
            row.doc_id,
            row.source,
            sum(span.words for span in row.spans if span.epoch == epoch),
        )
        for row in results["plan"]
        for epoch in {span.epoch for span in row.spans}
    )
    assert (
        Counter((row.doc_id, row.source, len(split_words(row.text))) for row in mixed)
        == planned
    )
    originals = {text for _, text, _ in ROWS if text}
    truncated = [row.text for row in mixed if row.text not in originals]
    assert truncated
    assert all(
        any(text.startswith(prefix) for text in originals) for prefix in truncated
    )
    assert {row[3:] for row in mixed} == {("extra",) * (len(mixed[0]) - 3)}


def test_seed_changes_sampled_documents_but_not_source_totals(results):
    plan = results["plan"]
    reseeded_plan = results["other seed"]
    assert totals(plan, taken) == totals(reseeded_plan, taken)
    assert {(row.doc_id, taken(row)) for row in plan} != {
        (row.doc_id, taken(row)) for row in reseeded_plan
    }


def test_sources_without_weights_are_not_sampled(results):
    plan = results["by name"]
    half_budget = 0.05 * sum(row.size for row in plan)
    assert +totals(plan, taken) == pytest.approx(
        {"b": half_budget, None: half_budget}, abs=1
    )


def test_empty_texts_and_empty_input_sample_nothing(results):
    expected = [(0, 0, 0.0, []) for _, text, _ in ROWS if not text]
    assert [row[2:] for row in results["no words"]] == expected
    assert results["empty"] == []


def test_source_mix_meets_targets_on_sample_data(results):
    rows = results["sample"]
    targets = {row.source: row.target for row in rows}
    assert totals(rows, lambda row: row.taken) == pytest.approx(targets, abs=2)
    assert all(row.taken <= 2 * row.size for row in rows)
