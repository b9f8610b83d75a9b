"""Read the Parquet tables in a source folder using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.schemas import KINDS, source_schema


def table_path(source: str, table: str) -> str:
    """Return the path of a source table, which may be a single file or a folder."""
    return f"{source}/{table}.parquet"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table using its declared schema."""
    return spark.read.schema(source_schema(table)).parquet(table_path(source, table))


def read_raw_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the eight raw extract tables in a source folder, keyed by kind."""
    return {kind: read_table(spark, source, f"raw_{kind}") for kind in KINDS}
