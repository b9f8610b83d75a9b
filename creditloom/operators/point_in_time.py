"""Relating anchors, such as loans, to the facts that were known before their date.

Facts and anchors both have a key and a ``date``. Only facts dated strictly before an anchor count
for it, and a null key or date matches nothing.

:func:`join_before` returns the pairs themselves. A job that only needs totals never forms them:
it gives each fact one ``cutoff``, the first day on which it counts, and :func:`totals_as_of` adds
the facts up along the calendar. The work is then linear even if one key holds a large share of
both the facts and the anchors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import filter_dated, filter_not_null, union_by_name
from creditloom.operators.measures import Measures, measure_aggregates
from creditloom.operators.skew import salted_join, adaptive_skew_join

_MAX_LOOKUP_DATES = 4


def join_before(
    facts: DataFrame, anchors: DataFrame, key: str, anchor_date: str
) -> DataFrame:
    """Pair each anchor with all facts of its key that are dated before its ``anchor_date``."""
    pairs = salted_join(
        filter_dated(facts), anchors, key, skewed="both", left_keys=facts
    )
    return pairs.filter(F.col("date") < F.col(anchor_date))


def with_next_anchor_cutoff(
    facts: DataFrame, anchors: DataFrame, key: str
) -> DataFrame:
    """Keep the facts that precede an anchor, with the next anchor's date as their ``cutoff``.

    All facts between two anchors then collapse before the next shuffle. Only a key's first few
    anchor dates are looked up; later facts get the following day, which gives the same totals.
    """
    # A key has at most one date per calendar day, however many anchors it has.
    in_order = F.sort_array(F.collect_set("date"))
    first_few = {
        f"_anchor_{place}": F.get(in_order, place) for place in range(_MAX_LOOKUP_DATES)
    }
    dates = anchors.groupBy(key).agg(
        F.max("date").alias("_last"),
        *(day.alias(name) for name, day in first_few.items()),
    )
    date = F.col("date")
    upcoming = (F.when(date < day, day) for day in map(F.col, first_few))
    return (
        salted_join(filter_dated(facts), dates, key, left_keys=facts)
        .filter(date < F.col("_last"))
        .select(
            *facts.columns, F.coalesce(*upcoming, F.date_add(date, 1)).alias("cutoff")
        )
    )


def with_next_day_cutoff(facts: DataFrame) -> DataFrame:
    """Give each fact the following day as ``cutoff``. This saves a join where facts are few."""
    return facts.withColumn("cutoff", F.date_add("date", 1))


def totals_as_of(
    facts: DataFrame, anchors: DataFrame, key: str, measures: Measures
) -> DataFrame:
    """Add to each anchor the measures over its key's facts with a ``cutoff`` up to its date.

    Every anchor row is returned once. Its measures are null if it has no such facts.
    """
    totals = filter_not_null(facts, key, "cutoff").groupBy(
        key, F.col("cutoff").alias("date")
    )
    questions = filter_not_null(anchors, key, "date").groupBy(key, "date")
    days = union_by_name(
        [
            totals.agg(*measure_aggregates(measures)),
            questions.agg(F.lit(True).alias("_asked")),
        ]
    )
    # A key has at most two rows per day, so the calendar bounds this window.
    so_far = (
        Window.partitionBy(key)
        .orderBy("date", F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = [
        measure.merge(name).over(so_far).alias(name)
        for name, measure in measures.items()
    ]
    answers = (
        days.select(key, "date", "_asked", *running).filter("_asked").drop("_asked")
    )
    return adaptive_skew_join(anchors, answers, [key, "date"], "left")
