"""Queries that run the corpus operators with production settings on a source directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.learning import TextModel, text_score
from creditloom.llm.mixing import MixConfig, plan_mix
from creditloom.llm.near_duplicates import cluster_near_duplicates
from creditloom.llm.neighbours import NeighbourIndex
from creditloom.llm.packing import tokenize_and_split, pack_pieces
from creditloom.llm.personal_data import find_personal_data
from creditloom.llm.quality import fit_quality
from creditloom.llm.similar_vectors import near_duplicate_vectors
from creditloom.llm.token_counts import count_tokens
from creditloom.llm.toxicity import FactorizationMachine, fit_toxicity
from creditloom.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget_share=1.5, max_epochs=2)
BASE_PII_KINDS = ("email", "ip", "card", "phone")
SCORE_THRESHOLD = 0.7


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.9."""
    return near_duplicate_vectors(
        _read_table(spark, source_dir, "embeddings"), threshold=0.9
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of each ``vec_id`` divisible by 20."""
    embeddings = _read_table(spark, source_dir, "embeddings")
    return NeighbourIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over ``TOKEN_LIMIT``."""
    counts = count_tokens(
        _read_table(spark, source_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with base-kind counts and digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(formatted, ",")

    return find_personal_data(_read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words ``MIX_CONFIG`` selects per document, with its source's size and target."""
    selected_words = F.aggregate(
        "spans.words", F.lit(0).cast("bigint"), lambda acc, words: acc + words
    )
    plan = plan_mix(_read_table(spark, source_dir, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        selected_words.alias("taken"),
        "source",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    documents = _read_table(spark, source_dir, "documents")
    pieces = tokenize_and_split(documents, PACKING_TOKENIZER, END_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_model(spark: SparkSession, source_dir: str) -> FactorizationMachine:
    """Fit the toxicity model, holding out one of three folds."""
    labels = _training_labels(spark, source_dir, "toxic", _in_fold(1, of=3))
    return fit_toxicity(_read_table(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag those held out from training."""
    return _score_documents(
        spark, source_dir, toxicity_model(spark, source_dir), _in_fold(1, of=3)
    )


def text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at word-level edit similarity >= 0.8."""
    return cluster_near_duplicates(_read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for quality, and flag those held out from training."""
    held_out = _in_fold(2, of=4)
    labels = _training_labels(spark, source_dir, "quality", held_out)
    return _score_documents(
        spark,
        source_dir,
        fit_quality(_read_table(spark, source_dir, "documents"), labels),
        held_out,
    )


def _read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, source_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = _read_table(spark, source_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _score_documents(
    spark: SparkSession, source_dir: str, model: TextModel, held_out: Column
) -> DataFrame:
    scored = _read_table(spark, source_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), text_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
