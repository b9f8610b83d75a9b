"""Test the pipeline stages in sequence on a synthetic corpus that exercises each stage."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from creditloom.concurrency import run_concurrently
from creditloom.llm.queries import PACKING_TOKENIZER
from creditloom.llm.tokenizing import read_tokenizer
from creditloom.operators.frames import literal_frame
from creditloom.sources.tables import table_path
from creditloom.storage.scratch import materialize
from tests.llm.corpora import documents, random_text, with_edge_case_rows

TOXIC_IDS = range(10, 200, 8)


def make_synthetic_rows():
    rng = random.Random(0)
    texts = [
        random_text(rng, 90) + " blorg, blorgish blorg" * (doc_id in TOXIC_IDS)
        for doc_id in range(200)
    ]
    texts[2], texts[3] = texts[1], f"{texts[1]} and more"
    texts[4] += " write to ann@mail.example"
    texts[5] = random_text(rng, 9000)
    rows = with_edge_case_rows(texts)
    return [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in rows
    ]


ROWS = make_synthetic_rows()


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    source_dir = str(tmp_path_factory.mktemp("corpus"))
    corpus_df = documents(spark, ROWS, ", source string, n_chars bigint")
    corpus_df.write.parquet(table_path(source_dir, "documents"))
    # Flip the held-out labels to catch leakage: no stage should depend on them.
    held_out_ids = {
        doc_id for doc_id in range(200) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    labels = [
        (doc_id, int((doc_id in TOXIC_IDS) != (doc_id in held_out_ids)))
        for doc_id in range(200)
    ]
    labels_df = literal_frame(spark, labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(table_path(source_dir, "labels"))

    def collect_stage_outputs(df):
        rows_by_stage = {"input": df.collect()}
        for name, stage in corpus_pipeline.STAGES:
            df = materialize(stage(spark, df, source_dir))
            rows_by_stage[name] = df.collect()
        return rows_by_stage

    jobs = [
        lambda: collect_stage_outputs(corpus_df),
        lambda: {"empty": collect_stage_outputs(corpus_df.limit(0))},
        lambda: {"whole": corpus_pipeline.run(spark, source_dir).collect()},
    ]
    stage_outputs, empty_outputs, pipeline_output = run_concurrently(
        spark, lambda job: job(), jobs
    )
    return stage_outputs | empty_outputs | pipeline_output


def test_toxicity_filter_removes_only_toxic_rows(outputs):
    expected = [row for row in outputs["input"] if row.doc_id not in TOXIC_IDS]
    assert Counter(outputs["toxicity"]) == Counter(expected)


def test_deduplication_removes_only_later_duplicates(outputs):
    removed = Counter(outputs["toxicity"]) - Counter(outputs["near_duplicates"])
    assert sorted(row.doc_id for row in removed.elements()) == [0, 2, 3, 201, 202]


def test_redaction_changes_only_personal_data(outputs):
    [redacted_row] = Counter(outputs["personal_data"]) - Counter(
        outputs["near_duplicates"]
    )
    assert redacted_row.text.endswith(" write to [EMAIL]")
    assert redacted_row.n_chars == len(redacted_row.text)


def test_mixing_upsamples_words_by_50_percent_and_preserves_columns(outputs):
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in outputs[stage])
        for stage in ("personal_data", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert list(outputs["mixing"][0].asDict()) == list(outputs["input"][0].asDict())


def test_packing_preserves_tokens_of_mixed_documents(outputs):
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    texts = [row.text for row in outputs["mixing"]]
    expected = Counter(
        token
        for encoding in tokenizer.encode_batch(texts)
        for token in [*encoding.ids, 1]
    )
    packed_ids = np.frombuffer(b"".join(row.ids for row in outputs["packing"]), "<u2")
    assert Counter(packed_ids.tolist()) == expected


def test_end_to_end_run_matches_stage_by_stage_run(outputs):
    end_to_end, staged = (
        Counter(row[:5] for row in outputs[name]) for name in ("whole", "packing")
    )
    assert end_to_end == staged


def test_every_stage_handles_empty_input(outputs):
    assert not any(outputs["empty"].values())
