"""Single-pass approximate ledger aggregations that shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.features.districts import account_districts
from creditloom.operators.frames import filter_dated
from creditloom.operators.skew import salted_join

PERCENTILES = (5, 25, 50, 75, 95)

# A rank error of 0.1%.
_QUANTILE_ACCURACY = 1_000
# 2 ** 14 HyperLogLog registers, for a standard error below 1%.
_REGISTER_BITS = 14
# Counters per top-k item, sized to keep the count error below 10% of the threshold.
_COUNTERS_PER_ITEM = 40


def approx_balance_quantiles(trans: DataFrame, account: DataFrame) -> DataFrame:
    """Estimate percentiles of ledger balances per account district and calendar year."""
    balances = filter_dated(trans, "balance").select(
        "account_id", F.year("date").alias("year"), "balance"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("balance", probabilities, _QUANTILE_ACCURACY)
    return (
        salted_join(balances, account_districts(account), "account_id")
        .groupBy("district_id", "year")
        .agg(
            F.count("*").alias("entries"),
            *(
                quantiles[i].alias(f"p{percentile:02}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def approx_active_accounts(trans: DataFrame) -> DataFrame:
    """Estimate distinct account and external counterparty counts per month, year and ``all`` time.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    sketch_cols = {
        "active_accounts": F.col("account_id"),
        "counterparties": _counterparty_key(),
    }
    monthly_sketches = (
        filter_dated(trans)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("*").alias("entries"),
            *(
                F.hll_sketch_agg(col, _REGISTER_BITS).alias(name)
                for name, col in sketch_cols.items()
            ),
        )
    )
    period_counts = monthly_sketches.rollup("year", "month").agg(
        F.sum("entries").alias("entries"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_cols
        ),
    )
    period_label = (
        F.when(F.isnull("year"), "all")
        .when(F.isnull("month"), F.col("year").cast("string"))
        .otherwise(F.format_string("%d-%02d", "year", "month"))
    )
    return period_counts.select(period_label.alias("period"), "entries", *sketch_cols)


def frequent_counterparties(trans: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return external accounts with at least ``min_share`` of the incoming or outgoing transfers.

    Counts are approximate: every counterparty that reaches ``min_share`` is reported, and none
    below 80% of that threshold is.
    """
    cutoff_share = 0.9 * min_share
    # The maximum number of items that can reach 80% of min_share, plus one for null counterparties.
    max_items = math.ceil(1 / (0.8 * min_share)) + 1
    top_items = F.call_function(
        "approx_top_k",
        F.col("party"),
        F.lit(max_items),
        F.lit(max_items * _COUNTERS_PER_ITEM),
    )
    transfers = trans.filter(F.col("operation").isin("transferin", "transferout"))
    key_parts = F.split("item", ":", 2)
    return (
        transfers.select("operation", _counterparty_key().alias("party"))
        .groupBy("operation")
        .agg(top_items.alias("top"), F.count("party").alias("operation_total"))
        .select("operation", "operation_total", F.inline("top"))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= F.col("operation_total") * cutoff_share)
        )
        .select(
            "operation",
            key_parts[1].alias("bank"),
            key_parts[0].alias("account"),
            F.col("count").alias("transfers"),
            "operation_total",
        )
    )


def _counterparty_key() -> Column:
    """Build an ``account:bank`` key, null if either part is null. The account is digits only."""
    return F.concat("account", F.lit(":"), "bank")
