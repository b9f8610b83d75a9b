"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory.
Every stage except the last preserves its input columns. Empty input produces empty output, and
null text is treated as an empty string.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.learning import text_score
from creditloom.llm.mixing import mix_documents
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.packing import tokenize_and_split, pack_pieces
from creditloom.llm.personal_data import redact_personal_data
from creditloom.sources.tables import table_path
from creditloom.storage.scratch import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using the model trained on the source directory.

    The score depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        text_score(queries.toxicity_model(spark, sf_dir)) < queries.SCORE_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return _update_char_counts(redact_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the configured source weights.

    Documents with no words are excluded, and at most one sampled row per source is truncated.
    """
    return _update_char_counts(mix_documents(docs, queries.MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates.

    Returns the chunks with their 16-bit token ``ids`` and positions in the packed sequences.
    """
    chunks = tokenize_and_split(
        docs,
        queries.PACKING_TOKENIZER,
        queries.END_ID,
        queries.SEQUENCE_TOKENS,
        id_bytes=2,
    )
    return pack_pieces(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""

    def run_stages() -> DataFrame:
        docs = spark.read.parquet(table_path(sf_dir, "documents"))
        for _, stage in STAGES[:-1]:
            docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_steps(spark, run_stages)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
