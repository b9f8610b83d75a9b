"""Pack tokenized documents into fixed-length sequences with little padding.

Best-fit decreasing bin packing only needs the number of pieces of each length. The plan is computed
from that histogram, whose size is bounded by the sequence length. Each piece is then assigned a
slot by its rank among pieces of the same length (based on Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021).
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    from_byte_buffer,
    lengths_to_bounds,
    owners,
    concat_ranges,
)
from creditloom.llm.positions import with_running_totals_by_section
from creditloom.llm.texts import slice_text_batches, select_texts
from creditloom.llm.tokenizing import ChunkEncoder, read_tokenizer
from creditloom.storage.scratch import materialize
from creditloom.storage.sizes import shuffle_partitions

_SLICE_BYTES = 4 << 20


class Slots(NamedTuple):
    """Slots for ``pieces`` equal-length pieces, from the same offset in consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned
    integers of ``id_bytes`` bytes each. A null or empty text yields one piece with just the end id.
    Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    loaded_tokenizer = read_tokenizer(tokenizer)
    if max(end_id + 1, loaded_tokenizer.get_vocab_size()) > 256**id_bytes:
        raise ValueError(f"The ids of {tokenizer} do not fit in {id_bytes} bytes.")
    shared = documents.sparkSession.sparkContext.broadcast(
        {"tokenizer": loaded_tokenizer}
    )
    return select_texts(documents).mapInArrow(
        partial(_tokenize_and_split_batches, shared, end_id, capacity, id_bytes),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from :func:`tokenize_and_split`.

    Sequences are filled contiguously from offset 0. Existing columns with these two names are
    overwritten and all others are preserved. Duplicate rows each get their own slot. Pieces of
    equal length are assigned slots in hash order. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    # Salt with the partition id so that even duplicate rows are spread across sections.
    salted_hash = F.xxhash64("doc_id", "piece", F.spark_partition_id())
    sectioned_df = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            "length",
            F.pmod(salted_hash, F.lit(shuffle_partitions(spark))).alias("section"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(sectioned_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots_df = spark.createDataFrame(pa.table(list(plan.T), Slots._fields))

    ranked_df = with_running_totals_by_section(
        sectioned_df, ["length"], ["row.doc_id", "row.piece"], {"rank": F.lit(1)}
    )
    slot = F.col("rank") - F.col("first_rank")
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        slot.between(0, F.col("pieces") - 1)
    )
    sequence_id = F.col("first_sequence") + F.call_function("div", slot, "per_sequence")
    offset = F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int, id_bytes: int = 4
) -> DataFrame:
    """Aggregate the output of :func:`pack_pieces` into one training row per sequence.

    Returns ``sequence_id, ids, pieces``. ``ids`` is padded to ``capacity`` with ``pad_id``.
    ``pieces`` lists ``offset, length, doc_id, piece`` in order, from which attention masks and
    position ids can be derived. Other columns are ignored.
    """
    padding = F.lit(pad_id.to_bytes(id_bytes, "little"))
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    pieces = F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    return packed_df.groupBy("sequence_id").agg(
        F.rpad(ids, capacity * id_bytes, padding).alias("ids"),
        F.sort_array(pieces).alias("pieces"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` pieces of each length.

    Sequences with the same layout are handled as one run. Each length adds at most two runs, so
    time and memory depend on ``capacity`` and not on the counts.
    """
    plan: list[Slots] = []
    runs_by_free_space: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit = bisect_left(runs_by_free_space, (length,))
            if best_fit < len(runs_by_free_space):
                free_space, run_start, run_size = runs_by_free_space.pop(best_fit)
            else:
                free_space = capacity
                run_start = num_sequences
                run_size = max(1, remaining // (capacity // length))
                num_sequences += run_size
            per_sequence = min(free_space // length, remaining)
            num_used = min(run_size, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    count - remaining,
                    num_used * per_sequence,
                    per_sequence,
                    run_start,
                    capacity - free_space,
                )
            )
            remaining -= num_used * per_sequence
            if num_used < run_size:
                insort(
                    runs_by_free_space,
                    (free_space, run_start + num_used, run_size - num_used),
                )
            if free_space > per_sequence * length:
                insort(
                    runs_by_free_space,
                    (free_space - per_sequence * length, run_start, num_used),
                )
    return plan


def _tokenize_and_split_batches(
    shared: Broadcast,
    end_id: int,
    capacity: int,
    id_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse their copy of a broadcast value across tasks, which preserves the encoder cache.
    encoder = shared.value.setdefault(
        "encoder", ChunkEncoder(shared.value["tokenizer"])
    )
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype(f"<u{id_bytes}", copy=False)
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = owners(lengths_to_bounds(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": from_byte_buffer(
                    ids, id_bytes * lengths_to_bounds(lengths), pa.binary()
                ),
            }
        )
