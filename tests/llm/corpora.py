"""Synthetic texts and vectors, plus the edge-case rows that every operator must handle."""

import random
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.operators.frames import literal_frame
from tests.helpers import LARGE_DATA_SETTINGS

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "vö", "zé", "pri", "do", "fa", "gu"]
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00\ufeff",
    "日本語の文章。 😀 e\u0301",
    "!" * 5000,
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row size score spans name key node section rank block draw origin document words part "
    "vector cells core component target offset"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text with a Zipf-like distribution: a few words are common and most are rare."""
    return " ".join(
        WORDS[int(len(WORDS) ** rng.random()) - 1] for _ in range(num_words)
    )


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Enumerate texts and ``EDGE_CASE_TEXTS``; add a null id, duplicate row and conflicting id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, "a text without an id"),
        rows[0],
        (0, "a second text under one id"),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that an operator must not confuse with its internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*COLLIDING_COLUMNS, "dotted.name"]}
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with the ``extra_schema`` and colliding columns."""
    return with_colliding_columns(
        literal_frame(spark, rows, f"doc_id bigint, text string{extra_schema}")
    )


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a ``vec_id, embedding`` DataFrame with colliding columns."""
    schema = "vec_id bigint, embedding array<double>"
    return with_colliding_columns(literal_frame(spark, rows, schema))


def invalid_vectors(dimension: int) -> list[tuple]:
    """Return rows excluded from all comparisons: invalid vectors (negative ids) and a null id."""
    tail = [1.0] * (dimension - 1)
    corrupt = [[value, *tail] for value in (None, float("nan"), float("inf"))]
    vectors = [
        None,
        [],
        [0.0] * dimension,
        [0.0] * dimension,
        tail,
        tail,
        *corrupt,
        *corrupt,
    ]
    return [
        *((-i, vector) for i, vector in enumerate(vectors, 1)),
        (None, [1.0, *tail]),
    ]


def as_if_large(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-table join strategies on small tables."""
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return session


def collect_concurrently(
    spark: SparkSession, jobs: Mapping[object, Callable[[], DataFrame]]
) -> dict:
    """Collect several small jobs concurrently, since each spends most of its time waiting."""
    results = run_concurrently(spark, lambda job: job().collect(), jobs.values())
    return dict(zip(jobs, results, strict=True))
