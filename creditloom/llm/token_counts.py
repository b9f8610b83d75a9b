"""Exact token counts without materializing each document's token ids.

Each distinct pre-token in the corpus is encoded once to count its pieces. A document's token count
is the sum of its pre-token frequencies times those counts. The most frequent pre-tokens would be
hot keys in that join, so they are broadcast and joined map-side; only the rest are shuffled.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditloom.llm.arrays import to_byte_buffer, owners, flatten_lists
from creditloom.llm.texts import slice_text_batches, select_texts
from creditloom.llm.tokenizing import (
    encode_each,
    find_indices,
    read_tokenizer,
    split_chunks,
)
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize, materialize_steps

_SLICE_BYTES = 4 << 20
_MAX_COMMON_PRE_TOKEN_BYTES = 64
# A chunk of Latin or Cyrillic letters is already a single pre-token.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def count_tokens(
    documents: DataFrame, tokenizer: str, max_common: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row, using the file at path ``tokenizer``.

    No special tokens are added, but a special token's string inside a text counts as that token.
    Null or empty text has zero bytes and tokens. Every input row produces one output row, even if
    its id is null or duplicated, and other columns are ignored. At most ``max_common`` short
    pre-tokens are broadcast, which affects performance but not the counts.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast

    def build_result() -> DataFrame:
        vocabulary = materialize(pre_token_pieces(documents, tokenizer))
        common = broadcast(_most_common(vocabulary, max_common))
        partial_counts = select_texts(documents).mapInArrow(
            partial(_join_common, broadcast(read_tokenizer(tokenizer)), common),
            "doc_id bigint, n_bytes bigint, common_tokens bigint, "
            "rare array<struct<pre_token string, frequency int>>",
        )
        with_row_id = materialize(
            partial_counts.withColumn("row", F.monotonically_increasing_id())
        )
        rare_counts = (
            adaptive_skew_join(
                with_row_id.select("row", F.inline("rare")), vocabulary, "pre_token"
            )
            .groupBy("row")
            .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
        )
        n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
        return with_row_id.join(rare_counts, "row", "left").select(
            "doc_id", "n_bytes", n_tokens.alias("n_tokens")
        )

    return materialize_steps(documents.sparkSession, build_result)


def pre_token_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Count the ``occurrences`` and ``pieces`` of each distinct ``pre_token`` in the corpus."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer)
    )
    return (
        select_texts(documents)
        .mapInArrow(
            partial(_count_pre_tokens, tokenizer_bc),
            "pre_token string, occurrences bigint",
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(
            partial(_count_pieces, tokenizer_bc),
            "pre_token string, occurrences bigint, pieces bigint",
        )
    )


def _most_common(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect short pre-tokens from as many top frequency buckets as fit within ``limit`` rows."""
    short_vocab = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    bucket = F.floor(4 * F.log2("occurrences"))
    top_buckets, total = [], 0
    for bucket_id, size in sorted(
        short_vocab.groupBy(bucket).count().collect(), reverse=True
    ):
        total += size
        if total <= limit:
            top_buckets.append(bucket_id)
    return (
        short_vocab.filter(bucket.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _pre_tokenize(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each occurrence's index into them, and per-text bounds."""
    chunks, chunk_bounds = split_chunks(texts)
    # The tokenizers library extracts special tokens and normalizes before pre-tokenizing, so chunks
    # that either step could change are left unsplit.
    added_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    unsplit_pattern = (
        "" if tokenizer.normalizer else "|".join([_PLAIN_WORD, *added_patterns])
    )
    is_unsplit = pc.match_substring_regex(chunks.dictionary, unsplit_pattern)
    unsplit = chunks.dictionary.filter(is_unsplit)
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    parts = [
        [chunk[start:end] for _, (start, end) in split(chunk)]
        for chunk in chunks.dictionary.filter(pc.invert(is_unsplit)).to_pylist()
    ]
    singletons = pa.ListArray.from_arrays(
        np.arange(len(unsplit) + 1, dtype=np.int32), unsplit
    )
    pre_token_lists = pa.concat_arrays([pa.array(parts, singletons.type), singletons])
    encoded = pre_token_lists.flatten().dictionary_encode()
    chunk_to_list = pc.rank(is_unsplit, tiebreaker="first").to_numpy() - 1
    index_lists = pa.ListArray.from_arrays(
        pre_token_lists.offsets, encoded.indices
    ).take(chunk_to_list)
    indices, bounds = flatten_lists(index_lists.take(chunks.indices))
    return encoded.dictionary, indices.to_numpy(), bounds[chunk_bounds]


def _count_pre_tokens(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        pre_tokens, indices, _ = _pre_tokenize(tokenizer.value, batch["text"])
        yield pa.record_batch(
            {"pre_token": pre_tokens, "occurrences": np.bincount(indices)}
        )


def _count_pieces(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = encode_each(tokenizer.value, batch["pre_token"])
        piece_counts = pa.concat_arrays(
            [id_lists.value_lengths() for id_lists in encoded]
        )
        yield batch.append_column("pieces", piece_counts.cast(pa.int64()))


def _join_common(
    tokenizer: Broadcast, common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the token counts of each text's common pre-tokens and list its rare ones' frequencies."""
    piece_lookup = np.append(common.value["pieces"], -1)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        pre_tokens, indices, bounds = _pre_tokenize(tokenizer.value, batch["text"])
        packed_keys, frequency = np.unique(
            owners(bounds) << 32 | indices, return_counts=True
        )
        text_idx = packed_keys >> 32
        pre_token_idx = packed_keys & 0xFFFFFFFF

        piece_counts = piece_lookup[
            find_indices(common.value["pre_token"], pre_tokens)
        ][pre_token_idx]
        rare_idx = np.flatnonzero(piece_counts < 0)
        token_counts = frequency * np.maximum(piece_counts, 0)

        rare_bounds = np.searchsorted(
            text_idx[rare_idx], np.arange(len(batch) + 1)
        ).astype(np.int32)
        rare_entries = pa.StructArray.from_arrays(
            [
                pre_tokens.take(pre_token_idx[rare_idx]),
                frequency[rare_idx].astype(np.int32),
            ],
            ["pre_token", "frequency"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(to_byte_buffer(batch["text"])[1]),
                "common_tokens": np.bincount(text_idx, token_counts, len(batch)).astype(
                    np.int64
                ),
                "rare": pa.ListArray.from_arrays(rare_bounds, rare_entries),
            }
        )
