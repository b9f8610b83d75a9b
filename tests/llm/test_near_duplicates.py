"""Test sketching, alignment and near-duplicate clustering against a reference edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.arrays import lengths_to_bounds
from creditloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from creditloom.llm.sequences import OrderMinHash, are_similar, overlap_upper_bounds
from creditloom.llm.texts import split_on_spaces
from tests.llm.corpora import (
    as_if_large,
    collect_concurrently,
    documents,
    random_text,
    with_edge_case_rows,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def check_similarity(pairs, threshold):
    texts = [text for pair in pairs for text in pair]
    words = np.uint32(np.concatenate(texts))
    bounds = lengths_to_bounds([len(text) for text in texts])
    return are_similar(
        words, bounds, np.arange(len(texts)).reshape(-1, 2).T, threshold
    ).tolist()


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        removed, added = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + removed] = [f"new{rng.random()}"] * added
    return " ".join(words)


def hash_texts(texts):
    words = split_on_spaces(pa.array([(text or "").lower() for text in texts]))
    return words.hashes(), words.bounds


def make_duplicate_groups():
    """Generate texts grouped by their expected near-duplicate cluster."""
    rng = random.Random(0)
    short_text, template, long_text, text_to_rotate = (
        random_text(rng, size) for size in (40, 200, 30_000, 400)
    )
    edit_chain = [random_text(rng, 300)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 12))
    boilerplate = random_text(rng, 60)
    return [
        [
            short_text,
            short_text,
            short_text.upper(),
            short_text.replace(" ", "\n "),
            apply_random_edits(rng, short_text, 1),
        ],
        [apply_random_edits(rng, template, 4) for _ in range(150)],
        [long_text, apply_random_edits(rng, long_text, 400)],
        edit_chain,
        [text_to_rotate],
        [" ".join(text_to_rotate.split()[200:] + text_to_rotate.split()[:200])],
        *([f"{boilerplate} {random_text(rng, 40)}"] for _ in range(80)),
        *([random_text(rng, 100)] for _ in range(50)),
    ]


def borderline():
    """Generate texts with shared boilerplate and similarities near the threshold.

    Their buckets still contain multiple clusters after the pivot comparisons.
    """
    rng = random.Random(1)
    boilerplate = random_text(rng, 60)
    templates = [
        f"{boilerplate} {random_text(rng, rng.randrange(18, 30))}" for _ in range(25)
    ]
    sampled = rng.choices(templates, [12] + [1] * 24, k=130)
    return [
        apply_random_edits(rng, template, rng.randrange(12)) for template in sampled
    ]


GROUPS = make_duplicate_groups()
ROWS = with_edge_case_rows([text for group in GROUPS for text in group])
BORDERLINE = borderline()


@pytest.fixture(scope="module")
def results(spark):
    borderline_df = documents(as_if_large(spark), list(enumerate(BORDERLINE)))
    jobs = {
        "classes": lambda: cluster_near_duplicates(documents(spark, ROWS)),
        "kept": lambda: drop_near_duplicates(
            documents(spark, ROWS[::-1]), block_words=3000
        ),
        "borderline": lambda: cluster_near_duplicates(borderline_df, block_words=400),
        "empty": lambda: drop_near_duplicates(documents(spark, [])),
    }
    return collect_concurrently(spark, jobs)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text(" \n\tabé日\x00", max_size=60), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, bounds = hash_texts(texts)
    words = [word for text in texts for word in text.split()]
    assert np.diff(bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5),
    st.integers(0, 10),
)
def test_banded_alignment_matches_full_edit_distance(pairs, threshold_tenths):
    expected = [
        10 * edit_distance(*pair) <= (10 - threshold_tenths) * max(map(len, pair))
        for pair in pairs
    ]
    assert check_similarity(pairs, threshold_tenths / 10) == expected


@pytest.mark.parametrize("size", [200, 6000])
def test_finds_alignment_at_band_boundary(size):
    text, max_shift = np.arange(size), size // 10
    pairs = [
        (text, text + max_shift),
        (text + max_shift, text),
        (text, text + max_shift + 1),
        (text, text + size),
    ]
    assert check_similarity(pairs, 0.8) == [True, True, False, False]


def test_alignment_skips_common_prefix_and_suffix_of_long_texts():
    long_text = np.arange(2_000_000)
    text = np.arange(3000)
    assert check_similarity(
        [(long_text, long_text), (long_text, long_text[:1_600_000])], 0.8
    ) == [True, True]
    edited_texts = [
        np.where((text % 2 == 1) & (text < num_edits * 2), 0, text)
        for num_edits in (600, 601)
    ]
    assert check_similarity([(text, edited) for edited in edited_texts], 0.8) == [
        True,
        False,
    ]


@settings(deadline=None, derandomize=True)
@given(SEQUENCES, SEQUENCES)
def test_overlap_upper_bound_never_underestimates(left, right):
    words = np.uint32(left + right)
    bounds = lengths_to_bounds([len(left), len(right)])
    upper_bound = overlap_upper_bounds(words, bounds, slice(1), slice(1, None)).item()
    assert upper_bound >= (Counter(left) & Counter(right)).total()


def test_minhash_keys_depend_on_order_and_repetition_but_not_batching():
    words = [f"w{i}" for i in range(300)]
    texts = [words, words[:240], words[::-1], words + words]
    sketch = OrderMinHash(shingle_words=1, picks=2, tables=2000)
    keys = sketch.keys(*hash_texts(map(" ".join, texts)))
    assert (keys[1:] == keys[0]).mean(axis=1) == pytest.approx(
        [0.8**2, 0, 0.5**2], abs=0.04
    )
    assert (sketch.keys(*hash_texts([" ".join(texts[3])])) == keys[3]).all()


def test_clusters_near_duplicates_and_keeps_distinct_texts_separate(results):
    bounds = lengths_to_bounds([len(group) for group in GROUPS]).tolist()
    cluster_ids = [first_id for first_id, group in zip(bounds, GROUPS) for _ in group]
    first_blank_id = bounds[-1]
    cluster_ids += [first_blank_id] * 3 + list(
        range(first_blank_id + 3, first_blank_id + 7)
    )
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    expected += [(None, None, True), (0, 0, False), (0, 0, True)]
    assert Counter(results["classes"]) == Counter(expected)


def test_deduplication_keeps_one_complete_row_per_cluster(results):
    deduplicated = results["kept"]
    expected = Counter(row.doc_id for row in results["classes"] if row.kept)
    assert Counter(row.doc_id for row in deduplicated) == expected
    assert len({row[:2] for row in deduplicated} & set(ROWS)) == len(deduplicated)
    assert {row.name for row in deduplicated} == {"extra"}


def test_splitting_large_buckets_into_blocks_preserves_clusters(results):
    hashes, bounds = hash_texts(BORDERLINE)
    keys = OrderMinHash().keys(hashes, bounds)
    words = np.split(np.uint32(hashes), bounds[1:-1])
    cluster_ids = list(range(len(words)))
    matches = check_similarity(combinations(words, 2), 0.8)
    for (left, right), is_similar in zip(
        combinations(cluster_ids, 2), matches, strict=True
    ):
        if is_similar and (keys[left] == keys[right]).any():
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    assert 5 < len(set(cluster_ids)) < 60
    assert sorted(row[:2] for row in results["borderline"]) == list(
        enumerate(cluster_ids)
    )


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
