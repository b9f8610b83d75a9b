"""Held-out accuracy tests for the toxicity and quality models. Insults and groups are fictional."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries
from creditloom.llm.learning import sample_labelled_texts, text_score
from creditloom.llm.quality import (
    AttentionModel,
    encode_passages,
    fit_attention,
    fit_quality,
    passage_attention,
)
from creditloom.llm.toxicity import fit_factorization_machine, fit_toxicity
from creditloom.operators.frames import literal_frame
from creditloom.sources.tables import table_path
from tests.llm.corpora import (
    collect_concurrently,
    documents,
    random_text,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id bigint, label int"
SPAM_TEXT = " ".join(["BUY$$$ NOW###"] * 32)


def make_toxicity_samples(seed, count):
    """Generate labelled texts where only word pairs, never individual words, predict toxicity."""
    rng = random.Random(seed)
    pairs = [("filthy zorblings", 1), ("filthy kitchens", 0), ("scrub zorblings", 0)]
    sampled_pairs = rng.choices([*pairs, ("scrub kitchens", 1)], k=count)
    texts = [
        words.replace(" ", f" {random_text(rng, 20)} ") for words, _ in sampled_pairs
    ]
    return pa.array(texts), np.array([label for _, label in sampled_pairs])


def make_quality_samples(seed, count):
    """Generate labelled texts where every other text contains one spam passage."""
    rng = random.Random(seed)
    docs = [
        [random_text(rng, 64) for _ in range(rng.randrange(2, 9))] for _ in range(count)
    ]
    for passages in docs[::2]:
        passages[rng.randrange(len(passages))] = SPAM_TEXT
    return pa.array(map(" ".join, docs)), np.arange(count) % 2


@pytest.fixture(scope="module")
def attention_model():
    return fit_attention(*make_quality_samples(0, 200), seed=0)


@pytest.fixture(scope="module")
def results(spark, large_sample):
    edge_case_df = documents(spark, with_edge_case_rows(["a fine text", "vile vile"]))
    labels = [(0, 0), (1, 1), (1, 1), (1, 0), (2, None), (3, 0), (None, 1), (99, 1)]

    def fit_and_score(fit, df, label_rows):
        model = fit(df, literal_frame(spark, label_rows, LABELS_SCHEMA))
        return df.select("text", text_score(model).alias("score"))

    jobs = {
        "toxic": lambda: queries.toxicity_scores(spark, large_sample),
        "quality": lambda: queries.quality_scores(spark, large_sample),
        "labels": lambda: spark.read.parquet(table_path(large_sample, "labels")),
    }
    for fit in (fit_toxicity, fit_quality):
        jobs[fit, "odd"] = lambda fit=fit: fit_and_score(fit, edge_case_df, labels)
        jobs[fit, "blank"] = lambda fit=fit: fit_and_score(
            fit, edge_case_df, [(2, 1), (3, 1)]
        )
        jobs[fit, "unlabelled"] = lambda fit=fit: fit_and_score(fit, edge_case_df, [])
        jobs[fit, "empty"] = lambda fit=fit: fit_and_score(
            fit, documents(spark, []), labels
        )
    return collect_concurrently(spark, jobs)


def test_factorization_machine_learns_interactions_linear_model_cannot():
    texts, labels = make_toxicity_samples(1, 400)
    accuracy = {
        rank: np.mean(
            (
                fit_factorization_machine(
                    *make_toxicity_samples(0, 1200), rank, 0.3, 0
                ).scores(texts)
                >= 0.7
            )
            == labels
        )
        for rank in (0, 4)
    }
    assert accuracy[0] < 0.65
    assert accuracy[4] > 0.95


def test_detects_toxicity_at_end_of_long_text():
    rng = random.Random(2)
    texts = [
        random_text(rng, 80) + " Blorg! Blorgish." * (i % 5 == 0) for i in range(200)
    ]
    model = fit_factorization_machine(
        pa.array(texts), np.int64(np.arange(200) % 5 == 0), 4, 0.3, 0
    )
    long_text = random_text(rng, 50_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} “blorgs”, blorg"])
    )
    assert clean_score < 0.3
    assert toxic_score > 0.7


def test_attention_gradients_match_finite_differences():
    texts, labels = make_quality_samples(3, 4)
    rng = np.random.default_rng(0)
    shapes = (param.shape for param in fit_attention(texts[:0], labels[:0], 0))
    model = AttentionModel._make(rng.normal(0, 0.5, shape) for shape in shapes)
    passages = encode_passages(texts)
    weights = rng.uniform(1, 2, 4)

    def loss(perturbed):
        return weights @ np.logaddexp(
            0, (1 - 2 * labels) * perturbed.forward(*passages).logits
        )

    for name, gradient in model.gradients(*passages, labels, weights)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        plus, minus = (
            model._replace(**{name: getattr(model, name) + s}) for s in (step, -step)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_attention_identifies_single_spam_passage_in_long_text(spark, attention_model):
    texts, labels = make_quality_samples(4, 100)
    assert np.mean((attention_model.scores(texts) >= 0.7) == labels) > 0.97
    long_text = f"{random_text(random.Random(5), 64 * 39)} {SPAM_TEXT}"
    assert attention_model.scores(pa.array([long_text]))[0] < 0.3
    df = documents(spark, [(1, long_text), (2, None)])
    weights = dict(passage_attention(df, attention_model).collect())
    assert (len(weights[1]), weights[2]) == (40, [1.0])
    assert weights[1][-1] > 0.5


def test_sampling_respects_limits_and_keeps_minority_class(spark):
    texts = documents(
        spark, [(i, f"{i:010}") for i in range(500)] + [(500, "long" * 999)]
    )
    labels = literal_frame(
        spark, [(i, int(i >= 497)) for i in range(501)], LABELS_SCHEMA
    )
    row_limited, byte_limited = (
        sample_labelled_texts(texts, labels, 40, max_bytes, 0)
        for max_bytes in (2000, 200)
    )
    assert np.bincount(row_limited[1]).tolist() == [20, 3]
    assert np.bincount(byte_limited[1]).tolist() == [10, 3]
    assert (
        sample_labelled_texts(texts.repartition(3), labels, 40, 200, 0)[0]
        == byte_limited[0]
    )


@pytest.mark.parametrize(
    ("label", "fold", "folds"), [("toxic", 1, 3), ("quality", 2, 4)]
)
def test_classifies_held_out_sample_documents(results, label, fold, folds):
    true_labels = {row.doc_id: row[label] for row in results["labels"]}
    rows = results[label]
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= 0.7)
    for value in (0, 1):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in held_out]) > 0.9


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scoring_handles_edge_case_rows_and_missing_labels(results, fit):
    scores = dict(results[fit, "odd"])
    assert len(results[fit, "odd"]) == 12
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert scores["vile vile"] > 0.5 > scores["a fine text"]
    assert dict(results[fit, "blank"])[""] > 0.7
    assert {row.score for row in results[fit, "unlabelled"]} == {0.5}
    assert results[fit, "empty"] == []
