"""Tables with one row per key, whose write cost scales with the number of changed rows.

The first key column is an integer ID. Files are clustered by ID, so key lookups read only the row
groups whose ID range can match. Before stored rows are joined to a large key set, a broadcast Bloom
filter on the IDs prunes the rows that cannot match, and only the rest are shuffled.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.frames import filter_not_null, empty_like, union_by_name
from creditloom.storage.scratch import materialize, scratch_scope
from creditloom.storage.sizes import fits_broadcast, estimate_input_bytes
from creditloom.storage.warehouse import Warehouse

COMPACTION_SETTING = "spark.creditloom.compactionBytes"

_DEFAULT_COMPACTION_BYTES = 64 << 20
_COMPACTION_RATIO = 0.2
_MAX_ID_RANGES = 32
# Maximum rows in a Bloom filter, regardless of ID count. More IDs raise the false positive rate.
_SIEVE_WORDS = 1 << 20
# Building a Bloom filter costs a scan and shuffles up to two numbers per lookup ID, to save one per
# stored ID. It only pays off if the table is more than this many times the size of the lookup rows.
_BLOOM_FILTER_BREAK_EVEN = 2

_CURRENT_ROWS_SQL = """
    WITH sieve AS (SELECT {word} AS _word, bit_or({bits}) AS _bits FROM {{changes}} GROUP BY ALL)
    SELECT /*+ BROADCAST(sieve) */ {columns} FROM {{base}} AS base LEFT ANTI JOIN sieve ON {passes}
    UNION ALL
    SELECT /*+ BROADCAST(sieve) */ {columns}
    FROM {{base}} AS base
    LEFT SEMI JOIN sieve ON {passes}
    LEFT ANTI JOIN {{changes}} AS changed USING ({keys})
    UNION ALL
    SELECT {columns}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _change DESC) AS _age
        FROM {{changes}}
    )
    WHERE _age = 1 AND NOT _removed
"""


class KeyedTable:
    """A warehouse table or view with one row per key."""

    def __init__(self, warehouse: Warehouse, name: str, *keys: str):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.warehouse.read(self.name)

    def matching(self, lookup_df: DataFrame, *, exactly: bool = True) -> DataFrame:
        """Return the rows that match the materialized ``lookup_df`` on the key columns it contains.

        ``exactly=False`` allows false positives, which saves a join if the caller joins anyway.
        """
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        candidates = self._stored().filter(_id_range_predicate(lookup_df, self.keys[0]))
        keys_df = lookup_df.select(join_keys)
        if fits_broadcast(keys_df):
            return self._current(candidates.join(keys_df, join_keys, "left_semi"))
        if exactly or estimate_input_bytes(
            candidates
        ) > _BLOOM_FILTER_BREAK_EVEN * estimate_input_bytes(lookup_df):
            candidates = _prefilter_by_ids(candidates, keys_df, self.keys[0])
        current_df = self._current(candidates)
        return (
            current_df.join(keys_df, join_keys, "left_semi") if exactly else current_df
        )

    def _stored(self) -> DataFrame:
        """Return the stored rows to scan in a lookup."""
        return self.read()

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the current rows for a set of keys, given all of their :meth:`_stored` rows."""
        return stored_df


class AppendOnlyTable(KeyedTable):
    """An append-only table in which each key is inserted once."""

    def prepare(self, template_df: DataFrame) -> None:
        """Create the table with the schema of ``template_df`` if it does not exist."""
        self.warehouse.create(self.name, template_df.schema)

    @scratch_scope()
    def insert_new(self, df: DataFrame) -> None:
        """Append rows whose key is not yet stored. Rows sharing a key must be exact duplicates."""
        new_df, stored_df = df.distinct(), self.read()
        if estimate_input_bytes(stored_df):
            new_df = materialize(new_df)
            new_df = new_df.join(
                self.matching(new_df, exactly=False), self.keys, "left_anti"
            )
        self.warehouse.append(
            self.name, new_df.select(stored_df.columns).sortWithinPartitions(self.keys)
        )

    def clear(self) -> None:
        """Truncate the table."""
        self.warehouse.replace(self.name, empty_like(self.read()))


class MergeOnReadTable(KeyedTable):
    """A merge-on-read view that supports inserts, updates and deletes.

    It merges a private base table with a private changelog, so readers see each change as soon as
    it is written. The changelog is compacted into the base once it exceeds both a fifth of the
    base's size and the configured minimum, which keeps reads cheap without changing their results.
    """

    def __init__(self, warehouse: Warehouse, name: str, *keys: str):
        super().__init__(warehouse, name, *keys)
        self._base = f"_base/{name}"
        self._changes = f"_changes/{name}"

    def start_from(
        self, build_initial_df: Callable[[], DataFrame], *, sort: bool = True
    ) -> None:
        """Recover pending rewrites, then build and store the initial rows if the table is missing.

        With ``sort=False`` rows are written in input order, which may limit data skipping.
        """
        self.warehouse.recover(self._base)
        self.warehouse.recover(self._changes)
        if self.warehouse.has(self.name):
            return
        df = (
            build_initial_df().sortWithinPartitions(self.keys)
            if sort
            else build_initial_df()
        )
        base_df = self.warehouse.replace(self._base, df)
        self.warehouse.replace(
            self._changes,
            _with_changelog_columns(empty_like(base_df), F.lit(0), removed=False),
        )
        columns = ", ".join(f"`{column}`" for column in base_df.columns)
        bloom_exprs = _sieve_terms(self.keys[0])
        sql = _CURRENT_ROWS_SQL.format(
            columns=columns, keys=", ".join(self.keys), **bloom_exprs
        )
        self.warehouse.create_view(
            self.name, sql, base=self._base, changes=self._changes
        )

    def upsert(self, df: DataFrame, removing: DataFrame | None = None) -> None:
        """Upsert ``df``, which must have unique keys, and delete the keys in ``removing``.

        This is idempotent but not atomic: a failure may leave only some of the keys changed.
        """
        changelog = self.warehouse.read(self._changes)
        version = zero_if_null(changelog.select(F.max("_change")).scalar()) + 1
        changes = [_with_changelog_columns(df, version, removed=False)]
        if removing is not None:
            changes.append(
                _with_changelog_columns(
                    removing.select(self.keys), version, removed=True
                )
            )
        self.warehouse.append(
            self._changes, union_by_name(changes).to(changelog.schema)
        )
        if self._has_outgrown_base():
            self.compact()

    def compact(self) -> None:
        """Merge the changelog into the base table, then truncate the changelog.

        A failure between the two steps is safe, as the changelog is simply applied again.
        """
        self.warehouse.rewrite(self._base, self.read().orderBy(self.keys))
        self.warehouse.rewrite(
            self._changes, empty_like(self.warehouse.read(self._changes))
        )

    def _stored(self) -> DataFrame:
        # The view scans the base twice to avoid shuffling unchanged rows. A lookup matches few rows
        # anyway, so it scans the base and changelog once and merges them after filtering.
        base_df = _with_changelog_columns(
            self.warehouse.read(self._base), F.lit(0), removed=False
        )
        return base_df.unionByName(self.warehouse.read(self._changes))

    def _current(self, stored_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(self.keys).orderBy(F.desc("_change"))
        is_latest = F.row_number().over(latest_first) == 1
        is_unchanged = F.max("_change").over(latest_first) == 0
        return (
            stored_df.withColumn("_stands", is_latest | is_unchanged)
            .filter(F.col("_stands") & ~F.col("_removed"))
            .drop("_stands", "_change", "_removed")
        )

    def _has_outgrown_base(self) -> bool:
        min_bytes = self.warehouse.spark.conf.get(
            COMPACTION_SETTING, str(_DEFAULT_COMPACTION_BYTES)
        )
        base_bytes, changelog_bytes = (
            estimate_input_bytes(self.warehouse.read(t))
            for t in (self._base, self._changes)
        )
        return changelog_bytes > max(int(min_bytes), _COMPACTION_RATIO * base_bytes)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on an ID column, with its size capped so it can always be broadcast."""
    word, bits = (F.expr(_sieve_terms(key)[name]) for name in ("word", "bits"))
    return df.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))


def matches_bloom_filter(key: str) -> Column:
    """Return the join condition that probes a filter from :func:`build_bloom_filter`.

    It matches every ID in the filter, plus some false positives.
    """
    return F.expr(_sieve_terms(key)["passes"])


def _with_changelog_columns(df: DataFrame, version: Column, removed: bool) -> DataFrame:
    return df.withColumns(
        {"_change": version.cast("bigint"), "_removed": F.lit(removed)}
    )


def _sieve_terms(key: str) -> dict[str, str]:
    """Return the Bloom filter SQL expressions for an ID column.

    ``word`` is the word index, ``bits`` the two-bit mask and ``passes`` the membership test.
    """
    key_hash = f"xxhash64(CAST(`{key}` AS BIGINT))"
    word = f"pmod(shiftright({key_hash}, 12), {_SIEVE_WORDS})"
    first_bit, second_bit = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (0, 6)
    )
    bits = f"({first_bit} | {second_bit})"
    return {
        "word": word,
        "bits": bits,
        "passes": f"_word = {word} AND ({bits} & ~_bits) = 0",
    }


def _prefilter_by_ids(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the IDs in ``keys_df``, plus false positives, without shuffling ``df``."""
    return df.join(
        F.broadcast(build_bloom_filter(keys_df, key)),
        matches_bloom_filter(key),
        "left_semi",
    )


def _id_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate covering all IDs in ``df`` with a few ranges, split at the widest gaps."""
    # The asinh scale maps all 64-bit IDs to some thousands of buckets, so the collect is small.
    bucket = F.floor(F.asinh(key) * 128)
    bounds = (
        filter_not_null(df, key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    if not bounds:
        return F.lit(False)
    _, min_ids, max_ids = zip(*sorted(bounds), strict=True)
    indices_by_gap = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_ID_RANGES - 1]), len(min_ids)]
    return reduce(
        or_,
        (
            F.col(key).between(min_ids[start], max_ids[end - 1])
            for start, end in pairwise(splits)
        ),
    )
