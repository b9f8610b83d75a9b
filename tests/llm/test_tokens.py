"""Test token counts and sequence packing against the tokenizer library and best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from creditloom.llm import queries
from creditloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from creditloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from creditloom.llm.token_counts import count_tokens, pre_token_pieces
from creditloom.llm.tokenizing import ChunkEncoder, read_tokenizer
from creditloom.sources.tables import table_path
from tests.llm.corpora import (
    as_if_large,
    collect_concurrently,
    documents,
    random_text,
    with_edge_case_rows,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1f\x85\xa0\u2003\u3000\u1680'.,!-1²Σİßéあ漢😀\u0301",
    *("  ", "'s", "'ll", "word", "Übung", "<|endoftext|>", "<|startoftext|>", "<|"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
RNG = random.Random(0)
ROWS = with_edge_case_rows(
    [
        *(random_text(RNG, RNG.randrange(60)) for _ in range(100)),
        *("".join(RNG.choices(FRAGMENTS, k=30)) for _ in range(400)),
        random_text(RNG, 40_000),
    ]
)
CAPACITY = 64
PAD_ID = 0xFFFE

cached_tokenizer = cache(read_tokenizer)


def reference_token_ids(tokenizer_name, text):
    return (
        cached_tokenizer(tokenizer_name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def expected_counts(rows, tokenizer_name):
    return Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(tokenizer_name, text)),
        )
        for doc_id, text in rows
    )


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(PACKING_TOKENIZER, text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(tokens), tokens.tobytes()


def best_fit_fills(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    return sorted(bin_loads)


def contiguous_fills(placements):
    bin_loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    return sorted(bin_loads.values())


@pytest.fixture(scope="module")
def results(spark, small_sample):
    edge_case_df = documents(as_if_large(spark), ROWS)
    empty_df = documents(spark, [])
    sample_df = spark.read.parquet(table_path(small_sample, "documents"))

    def pack_documents(df):
        pieces_df = tokenize_and_split(df, PACKING_TOKENIZER, 1, CAPACITY)
        return pack_pieces(
            pieces_df.selectExpr("*", "'kept' AS rank", "'replaced' AS offset"),
            CAPACITY,
        )

    jobs = {
        "all common": lambda: count_tokens(edge_case_df, COUNTING_TOKENIZER),
        "few common": lambda: count_tokens(
            edge_case_df, COUNTING_TOKENIZER, max_common=20
        ),
        "none common": lambda: count_tokens(
            edge_case_df, PACKING_TOKENIZER, max_common=0
        ),
        "nothing counted": lambda: count_tokens(empty_df, COUNTING_TOKENIZER),
        "packed": lambda: pack_documents(edge_case_df),
        "assembled": lambda: assemble_sequences(
            pack_documents(edge_case_df), CAPACITY, PAD_ID
        ),
        "nothing assembled": lambda: assemble_sequences(
            pack_documents(empty_df), CAPACITY, PAD_ID
        ),
        "nothing packed": lambda: pack_documents(empty_df),
        "sample": lambda: sample_df.select("doc_id", "text"),
        "sample counted": lambda: queries.token_counts(spark, small_sample),
        "sample packed": lambda: queries.packed_sequences(spark, small_sample),
    }
    return collect_concurrently(spark, jobs)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    encoder = ChunkEncoder(cached_tokenizer(name))
    for batch in (texts[:1], texts):
        ids, bounds = encoder.encode(pa.array(batch))
        encoded = [tokens.tolist() for tokens in np.split(ids, bounds[1:-1])]
        assert encoded == [reference_token_ids(name, text) for text in batch]


def test_rejects_tokenizer_that_merges_across_whitespace(tmp_path):
    path = str(tmp_path / "whole_texts.json")
    Tokenizer(models.WordLevel({"?": 0}, "?")).save(path)
    with pytest.raises(ValueError, match="cross white space"):
        read_tokenizer(path)


@pytest.mark.parametrize(
    ("case", "name"),
    [
        ("all common", COUNTING_TOKENIZER),
        ("few common", COUNTING_TOKENIZER),
        ("none common", PACKING_TOKENIZER),
    ],
)
def test_counts_match_tokenizer_for_every_join_strategy(results, case, name):
    assert Counter(results[case]) == expected_counts(ROWS, name)


def test_each_pre_token_is_listed_once(spark):
    df = documents(spark, [(1, "it's it's"), (2, "it's zzyzx!!")])
    actual = pre_token_pieces(df, COUNTING_TOKENIZER).collect()
    occurrences = {"it": 2, "'s": 3, " it": 1, " zzyzx": 1, "!!": 1}
    assert sorted(actual) == sorted(
        (word, count, len(reference_token_ids(COUNTING_TOKENIZER, word)))
        for word, count in occurrences.items()
    )


def test_counts_sample_tokens_and_flags_long_documents(results):
    actual = results["sample counted"]
    expected = expected_counts(results["sample"], COUNTING_TOKENIZER)
    assert Counter(row[:3] for row in actual) == expected
    assert {(row.n_tokens > 1024, row.over_limit) for row in actual} == {(0, 0), (1, 1)}


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + position * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 30)
        for sequence_index, position in (
            divmod(slot, run.per_sequence) for slot in range(run.pieces)
        )
    ]
    assert Counter(length for *_, length in slots) == histogram
    assert contiguous_fills(slots) == best_fit_fills(Counter(histogram).elements(), 30)


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(plan_slots({length: 10**11 // length for length in range(1, 4097)}, 4096))
        < 20_000
    )


def test_packing_preserves_token_ids_and_matches_best_fit(results):
    packed = results["packed"]
    assert Counter(row[:5] for row in packed) == Counter(
        expected_pieces(ROWS, CAPACITY)
    )
    assert {row.rank for row in packed} == {"kept"}
    bin_loads = contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert bin_loads == best_fit_fills([row.length for row in packed], CAPACITY)


def test_assembled_sequences_contain_all_pieces_and_are_right_padded(results):
    expected = Counter(
        (doc_id, piece, ids)
        for doc_id, piece, *_, ids in expected_pieces(ROWS, CAPACITY)
    )
    actual = Counter()
    for _, ids, pieces in results["assembled"]:
        *piece_tokens, padding = np.split(
            np.frombuffer(ids, "<u4"),
            [offset + length for offset, length, *_ in pieces],
        )
        for piece, tokens in zip(pieces, piece_tokens, strict=True):
            actual[piece.doc_id, piece.piece, tokens.tobytes()] += 1
        assert padding.tolist() == [PAD_ID] * (CAPACITY - sum(map(len, piece_tokens)))
    assert actual == expected


def test_packs_sample_with_correct_checksums(results):
    packed = results["sample packed"]
    pieces = expected_pieces(results["sample"], 4096)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert (
        max(
            contiguous_fills(
                (row.sequence_id, row.offset, row.length) for row in packed
            )
        )
        <= 4096
    )


def test_rejects_oversized_pieces_and_token_ids(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_and_split(documents(spark, []), PACKING_TOKENIZER, 1, 8, id_bytes=1)


def test_empty_input_returns_no_rows(results):
    assert results["nothing counted"] == results["nothing packed"] == []
    assert results["nothing assembled"] == []
