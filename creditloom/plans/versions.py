"""Version history of ledger entries with validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.copies import deduplicate_with_minimal_shuffle
from creditloom.plans.ledger import as_baseline_feed, reject_null_ids
from creditloom.storage.keyed import AppendOnlyTable, MergeOnReadTable
from creditloom.storage.scratch import materialize, scratch_scope
from creditloom.storage.warehouse import Warehouse

_DELIVERY_ORDER = ("delivered_at", "feed_id")
_SECTION_KEYS = ["trans_id", "section"]


class LedgerHistory:
    """The ``ledger_versions`` table, which supports point-in-time reads of the ledger.

    A record starts a new version unless it equals the previously delivered one. All records are
    retained in ``feed_records``, since a late arrival can turn a duplicate into a revert to older
    values. Applying a feed is idempotent, so an interrupted job can safely be rerun.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._versions = MergeOnReadTable(
            warehouse, "ledger_versions", "trans_id", "version"
        )
        self._records = AppendOnlyTable(
            warehouse, "feed_records", "trans_id", "feed_id"
        )

    def start_from(self, trans: DataFrame) -> None:
        """Prepare for feeds, storing the extract as version 1 if there is no history yet."""

        def build_initial_versions() -> DataFrame:
            records = as_baseline_feed(
                deduplicate_with_minimal_shuffle(trans, "trans_id")
            )
            version_cols = {"version": F.lit(1), "valid_to": F.col("delivered_at")}
            return _to_stored_schema(
                records.withColumns(version_cols), trans.columns[1:]
            )

        self._versions.start_from(build_initial_versions, sort=False)

    def read(self) -> DataFrame:
        """Return all versions. ``valid_from`` is null for the extract, ``valid_to`` for the latest."""
        return self._versions.read()

    def as_of(self, timestamp: str) -> DataFrame:
        """Return the ledger as of an ISO date or time, including records delivered at that instant."""
        as_of_time = F.lit(datetime.fromisoformat(timestamp).isoformat()).cast(
            "timestamp_ntz"
        )
        has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_time)
        not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_time)
        snapshot = self.read().filter(has_started & not_expired)
        return snapshot.drop("version", "feed_id", "valid_from", "valid_to")

    @scratch_scope()
    def add(self, feed: DataFrame) -> None:
        """Apply a feed, recomputing versions only for the entries it contains."""
        value_cols = feed.drop("trans_id", *_DELIVERY_ORDER).columns
        records = reject_null_ids(feed, self._warehouse)
        self._records.prepare(records)
        self._records.insert_new(records)

        trans_ids = materialize(records.select("trans_id").distinct())
        extract_versions = self._versions.matching(trans_ids).filter(
            F.isnull("feed_id")
        )
        baseline = as_baseline_feed(extract_versions.select("trans_id", *value_cols))
        versions = _versions(
            baseline.unionByName(self._records.matching(trans_ids)), value_cols
        )
        self._versions.upsert(_to_stored_schema(versions, value_cols))


def _versions(records: DataFrame, value_cols: list[str]) -> DataFrame:
    """Return the records that start a new ``version``, each with its ``valid_to``.

    Each window covers one section (an entry's records within a range partition) or one row per
    section. Only a partition's first and last entries can span partitions, so only those need
    boundary state.
    """
    section_window = Window.partitionBy(_SECTION_KEYS).orderBy(*_DELIVERY_ORDER)
    partitioned = records.repartitionByRange("trans_id", *_DELIVERY_ORDER)
    section = F.spark_partition_id().alias("section")
    content = F.struct(*value_cols).alias("content")
    sectioned = partitioned.select("trans_id", section, *_DELIVERY_ORDER, content)
    # ``differs`` is null for a section's first record and is resolved from the boundary state.
    previous = F.lag("content").over(section_window)
    has_changed = F.when(previous.isNotNull(), ~previous.eqNullSafe(F.col("content")))
    flagged = materialize(sectioned.withColumn("differs", has_changed))

    boundary_id = F.explode(F.array(F.min("trans_id"), F.max("trans_id"))).alias(
        "trans_id"
    )
    boundary_keys = F.broadcast(flagged.groupBy("section").agg(boundary_id))
    boundary_state = _section_boundaries(
        flagged.join(boundary_keys, _SECTION_KEYS, "left_semi")
    )
    version_starts = (
        flagged.join(F.broadcast(boundary_state), _SECTION_KEYS, "left")
        .filter(F.coalesce("differs", ~F.col("content").eqNullSafe(F.col("before"))))
        .select(*_SECTION_KEYS, *_DELIVERY_ORDER, "version", "valid_to", "content.*")
    )
    return version_starts.withColumns(
        {
            "version": (
                zero_if_null("version") + F.row_number().over(section_window)
            ).cast("int"),
            "valid_to": F.coalesce(
                F.lead("delivered_at").over(section_window), "valid_to"
            ),
        }
    )


def _section_boundaries(flagged: DataFrame) -> DataFrame:
    """Compute the boundary state that each section needs from the entry's other sections.

    ``before`` and ``version`` are the content and version preceding the section. ``valid_to`` is
    the earliest time at which a later section starts a new version.
    """
    sections = flagged.groupBy(_SECTION_KEYS).agg(
        F.min_by("content", F.struct(*_DELIVERY_ORDER)).alias("first"),
        F.max_by("content", F.struct(*_DELIVERY_ORDER)).alias("last"),
        F.count_if("differs").alias("changes"),
        F.min("delivered_at").alias("opened_at"),
        F.min(F.when(F.col("differs"), F.col("delivered_at"))).alias("changed_at"),
    )

    entry_window = Window.partitionBy("trans_id")
    preceding = entry_window.orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = entry_window.orderBy(F.desc("section")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_new_version = ~F.col("first").eqNullSafe(F.col("before"))
    first_valid_from = F.when(starts_new_version, F.col("opened_at")).otherwise(
        F.col("changed_at")
    )
    return sections.withColumn(
        "before", F.lag("last").over(entry_window.orderBy("section"))
    ).select(
        *_SECTION_KEYS,
        "before",
        F.sum(F.col("changes") + starts_new_version.cast("int"))
        .over(preceding)
        .alias("version"),
        F.min(first_valid_from).over(following).alias("valid_to"),
    )


def _to_stored_schema(versions: DataFrame, value_cols: list[str]) -> DataFrame:
    valid_from = F.col("delivered_at").alias("valid_from")
    return versions.select(
        "trans_id", "version", *value_cols, "feed_id", valid_from, "valid_to"
    )
