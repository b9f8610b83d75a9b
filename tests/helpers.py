"""Test helpers for building small DataFrames, inspecting results and simulating job crashes."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.frames import literal_frame
from creditloom.storage.keyed import COMPACTION_SETTING
from creditloom.storage.sizes import SKEW_THRESHOLD_SETTING

# Force the large-table code paths on small tables: salting, compaction and no broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SKEW_THRESHOLD_SETTING: "0",
    COMPACTION_SETTING: "0",
}


class SimulatedCrashError(Exception):
    """Raised to simulate a job being killed."""


def table(spark: SparkSession, schema: str, csv_text: str) -> DataFrame:
    """Build a DataFrame from CSV lines. Empty and missing fields become null."""
    rows = [(line.strip(),) for line in csv_text.strip().splitlines()]
    lines_df = literal_frame(spark, rows, "line string")
    return lines_df.select(F.from_csv("line", schema).alias("row")).select("row.*")


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> dict:
    """Evaluate a column expression on each value and return a mapping of value to result."""
    df = literal_frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.repartition(1).select("value", column_fn(F.col("value"))).collect())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping(
    owner: object, method: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Raise ``SimulatedCrashError`` on the nth call to a method, before or after it runs."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrashError

    with patch.object(owner, method, crash_on_nth_call):
        yield
