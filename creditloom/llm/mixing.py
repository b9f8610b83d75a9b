"""Mix sources to target weights by Sainte-Lague apportionment, using only Spark SQL functions.

1. Each source gets a target word count: its weighted share of the budget, up to a cap.
2. The budget is split into equal blocks, which go to the highest quotients ``target / 1, / 3, / 5``
   and fill the shards in that order. This gives each shard integer quotas close to the weights.
3. Each source's documents are shuffled by seed and packed into blocks that fill its quotas in
   order. No document repeats until all are used, and only a source's last block truncates one.

Sources, blocks and documents are ranked with range partitioning to avoid a single-task bottleneck.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.positions import with_running_totals
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize, materialize_steps

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_BIDS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping by source name, where unlisted sources get zero weight, or a
    sequence assigned round-robin to sources in code point order, with the null source last. The mix
    has ``budget_share`` times the corpus word count and uses no word over ``max_epochs`` times.
    Blocks have ``max_block_words`` words, or fewer if the corpus would not fill ``min_blocks``.
    """

    weights: Sequence[float] | Mapping[str | None, float]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    max_block_words: int = 4096
    min_blocks: int = 1 << 17
    blocks_per_shard: int = 4096


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute which word spans of each document are included in the mix.

    Returns ``doc_id, source, size, source_size, target, spans``. Each span assigns ``words`` words
    from word offset ``start`` to a ``shard`` in the given ``epoch`` of the source. Null and blank
    texts have size 0 and no spans, and null is treated as a regular source. Rows with null or
    duplicate ids are included, and other columns are ignored. Quotient ties go to the source that
    sorts first. The result depends on the rows and the seed, not on row order or partitioning.
    """

    def build_plan() -> DataFrame:
        positioned, spans = _allocate_to_shards(
            materialize(_measure_documents(documents, config)), config
        )
        span = F.struct("epoch", "start", "words", "shard")
        spans_by_row = spans.groupBy("row").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        return positioned.join(spans_by_row, "row", "left").select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            F.coalesce("spans", F.array()).alias("spans"),
        )

    return materialize_steps(documents.sparkSession, build_plan)


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows selected by :func:`plan_mix`, once per epoch, with all their columns.

    At most one copy per source is partial; its ``text`` is truncated after the last selected word.
    """
    doc_stats = materialize(
        _measure_documents(documents, config, F.struct("*").alias("document"))
    )

    def count_selected_words() -> DataFrame:
        _, spans = _allocate_to_shards(doc_stats.drop("document"), config)
        return spans.groupBy("row", "epoch").agg(F.sum("words").alias("words"))

    copies = doc_stats.join(
        materialize_steps(documents.sparkSession, count_selected_words), "row"
    )
    text = F.col("document.text")
    prefix_pattern = F.format_string(
        f"^(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{%d}}+", "words"
    )
    truncated_text = F.when(
        F.col("words") < F.col("size"), F.regexp_substr(text, prefix_pattern)
    )
    document = F.col("document").withField("text", truncated_text.otherwise(text))
    return copies.select(document.alias("document")).select("document.*")


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count, given one row per source with ``source_size`` and ``weight``.

    Uses water-filling: redistributing the excess over the caps leaves all uncapped sources with the
    same words per unit of weight. That level is the maximum found by capping sources one at a time
    in ascending order of cap-to-weight ratio.
    """
    cap = config.max_epochs * F.col("source_size")
    weight = F.col("weight")
    budget = config.budget_share * source_sizes.select(F.sum("source_size")).scalar()
    active_sources = source_sizes.filter(weight > 0)
    running_totals = with_running_totals(
        active_sources,
        [cap / weight, "source_rank"],
        {"capped_words": cap, "capped_weight": weight},
    )
    total_weight = active_sources.select(F.sum(weight)).scalar()
    uncapped_weight = F.greatest(total_weight - F.col("capped_weight"), weight)
    levels = running_totals.select(
        ((budget - F.col("capped_words")) / uncapped_weight).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    return source_sizes.withColumn(
        "target", F.least(cap.cast("double"), weight * level)
    )


def compute_shard_quotas(
    sources: DataFrame, blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Apportion blocks among sources with ``source_rank``, ``target`` and ``supply`` columns.

    Returns ``shard, source_rank, quota, first_block``, where ``first_block`` is the number of the
    source's blocks in earlier shards. No source gets more than ``supply`` blocks.
    """
    last_block = F.col("supply") - 1
    chunk_starts = F.sequence(F.lit(0), last_block, F.lit(_BIDS_PER_ROW))
    chunk_blocks = F.sequence(
        "from_block", F.least(F.col("from_block") + _BIDS_PER_ROW - 1, last_block)
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    candidates = (
        sources.filter((F.col("target") > 0) & (F.col("supply") > 0))
        .select(
            "source_rank",
            "target",
            "supply",
            F.explode(chunk_starts).alias("from_block"),
        )
        .repartition(sources.sparkSession.sparkContext.defaultParallelism)
        .withColumn("block", F.explode(chunk_blocks))
        .select("source_rank", "block", quotient.alias("quotient"))
    )
    ranked = with_running_totals(
        candidates, [F.desc("quotient"), "source_rank", "block"], {"seat": F.lit(1)}
    )
    return (
        ranked.filter(F.col("seat") < blocks)
        .groupBy(
            _int_div(F.col("seat"), blocks_per_shard).alias("shard"), "source_rank"
        )
        .agg(F.count("*").alias("quota"), F.min("block").alias("first_block"))
    )


def _measure_documents(
    documents: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"[^{_WHITESPACE_CHARS}]+")
    )
    return documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        word_count.cast("bigint").alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
        *extra_cols,
    )


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        source_keys = [
            F.struct(F.lit(name).cast("string").alias("source")) for name in weights
        ]
        weight_map = F.map_from_arrays(
            F.array(*source_keys), F.lit(list(map(float, weights.values())))
        )
        return F.coalesce(F.try_element_at(weight_map, "origin"), F.lit(0.0))
    weight_index = (F.col("source_rank") % len(weights)).cast("int")
    return F.get(F.lit(list(map(float, weights))), weight_index)


def _allocate_to_shards(
    doc_stats: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_stats`` with source statistics, and ``row, epoch, shard, start, words``."""
    ranked = with_running_totals(
        doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size")),
        [F.asc_nulls_last("origin.source")],
        {"source_rank": F.lit(1), "source_start": F.col("source_size")},
    )
    weighted = materialize(ranked.withColumn("weight", _source_weight(config.weights)))
    sources = compute_source_targets(weighted, config)

    cap = config.max_epochs * F.col("source_size")
    available_words = sources.agg(F.sum(cap)).first()[0] or 0
    block_words = min(
        max(available_words // config.min_blocks, 1), config.max_block_words
    )
    max_blocks = _int_div(cap + block_words - 1, block_words)
    # Count a capped source's final partial block too, so even a tiny source is included in full.
    target_blocks = F.when(
        F.col("target") < cap, F.col("target") / block_words
    ).otherwise(max_blocks)
    source_targets = sources.select(
        "source_rank", target_blocks.alias("target"), max_blocks.alias("supply")
    )
    total_blocks = source_targets.agg(F.round(F.sum("target"), 3)).first()[0] or 0
    quotas = compute_shard_quotas(
        source_targets, round(total_blocks), config.blocks_per_shard
    )

    positioned = with_running_totals(
        adaptive_skew_join(doc_stats, sources, "origin"),
        ["source_rank", "draw", "row"],
        {"position": F.col("size")},
    )
    return positioned, _fill_shard_quotas(
        positioned, quotas, block_words, config.max_epochs
    )


def _fill_shard_quotas(
    positioned: DataFrame, quotas: DataFrame, block_words: int, epochs: int
) -> DataFrame:
    """Split the epochs of each source's shuffled documents into blocks and fill the quotas."""
    first_word = F.col("first_word")
    size = F.col("size")
    offset_in_source = F.col("position") - F.col("source_start")
    spanned_blocks = F.sequence(
        _int_div(first_word, block_words), _int_div(first_word + size - 1, block_words)
    )
    doc_blocks = (
        positioned.filter(size > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn(
            "first_word", F.col("epoch") * F.col("source_size") + offset_in_source
        )
        .withColumn("block", F.explode(spanned_blocks))
    )
    quota_blocks = F.sequence("first_block", F.col("first_block") + F.col("quota") - 1)
    shard_blocks = quotas.select(
        "source_rank", "shard", F.explode(quota_blocks).alias("block")
    )
    start = F.greatest(F.col("block") * block_words - first_word, F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - first_word, size)
    # Force a sort-merge join: Spark's size estimates ignore explode, so broadcasting is unsafe.
    return (
        doc_blocks.join(shard_blocks.hint("merge"), ["source_rank", "block"])
        .groupBy("row", "epoch", "shard")
        .agg(F.min(start).alias("start"), F.sum(end - start).alias("words"))
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
