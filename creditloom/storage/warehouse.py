"""A namespace of Parquet tables, with commit markers to detect tables left incomplete by a job."""

import json
import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.storage import files
from creditloom.storage.scratch import scratch_folder

PARTITION_COLUMN = "part"

_COMMIT_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


class IncompleteTableError(RuntimeError):
    """The table is missing, or the job that was writing it has not finished."""


class Warehouse:
    """Tables stored as plain Parquet folders under one root, each with a single writer at a time.

    A table is committed by writing its schema marker, which happens last. The warehouse never
    writes to a folder it did not create. DataFrames with a ``part`` column are partitioned by it.
    Views are read like tables, and names containing a slash are private.

    The root is created if it is missing. If none is given, tables are stored in scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark)
        files.make_folder(spark, self.root)

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{name}"

    def tables(self) -> list[str]:
        """List the names of the committed tables."""
        markers = files.glob_names(self.spark, self._schema_note("*"))
        return sorted(
            filter(self.has, (marker.removesuffix(".json") for marker in markers))
        )

    def has(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return bool(files.read_marker(self.spark, self._schema_note(name)))

    def read(self, name: str) -> DataFrame:
        """Read a committed table or view."""
        metadata = self._note(name)
        if "sql" in metadata:
            tables = {
                alias: self.read(table) for alias, table in metadata["tables"].items()
            }
            return self.spark.sql(metadata["sql"], **tables)
        return self.spark.read.schema(StructType.fromJson(metadata)).parquet(
            self.path(name)
        )

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.has(name):
            self._claim(name)
            files.make_folder(self.spark, self.path(name))
            self._note_schema(name, schema)

    def create_view(self, name: str, sql: str, **tables: str) -> None:
        """Create a view from a SQL query in which each ``{alias}`` refers to one of ``tables``."""
        self._claim(name)
        metadata_json = json.dumps({"sql": sql, "tables": tables})
        files.write_marker(self.spark, self._schema_note(name), metadata_json)

    def withdraw(self, name: str) -> None:
        """Mark a table as uncommitted and discard any pending rewrite, keeping its data files."""
        self._blank(self._schema_note(name))
        self._blank(self._pending_note(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written table.

        ``df`` must not be derived from the table itself; use :meth:`rewrite` for that.
        """
        self._claim(name)
        self.withdraw(name)
        _writer(df).parquet(self.path(name))
        self._note_schema(name, df.schema)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table. Not atomic: a failure may leave a partial write."""
        # With a fixed attempt ID, Hadoop would also commit leftover task output from a killed job.
        writer = _writer(df).option(_COMMIT_ATTEMPT_SETTING, secrets.randbits(31))
        writer.mode("append").parquet(self.path(name))

    def put_part(self, name: str, partition: int, df: DataFrame) -> DataFrame:
        """Overwrite one partition of a table and return it. Retries are idempotent."""
        self.create(
            name,
            df.withColumn(PARTITION_COLUMN, F.lit(partition).cast("bigint")).schema,
        )
        _writer(df).parquet(self._part_path(name, partition))
        return self.spark.read.schema(df.schema).parquet(
            self._part_path(name, partition)
        )

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with a DataFrame that may be derived from it.

        The data is fully staged before the table is modified. A failure during staging leaves the
        table unchanged. After a later failure, :meth:`recover` completes the rewrite.
        """
        self._claim(name)
        _writer(df).parquet(self._staging(name))
        files.write_marker(self.spark, self._pending_note(name), df.schema.json())
        self.recover(name)

    def recover(self, name: str) -> None:
        """Complete a table's pending rewrite, if there is one. Writers call this on startup."""
        schema_json = files.read_marker(self.spark, self._pending_note(name))
        if not schema_json:
            return
        schema = StructType.fromJson(json.loads(schema_json))
        staged_df = self.spark.read.schema(schema).parquet(self._staging(name))
        _writer(staged_df).parquet(self.path(name))
        self._note_schema(name, schema)
        self._blank(self._pending_note(name))
        _writer(self.spark.range(0)).parquet(self._staging(name))

    def register(self, database: str) -> None:
        """Register the tables in Spark's catalog so that SQL can query them as ``database.table``.

        They are external tables, so the catalog does not own their files. Registering again
        refreshes their entries. Views list their files again on every query.
        """
        catalog = self.spark.catalog
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        for name in self.tables():
            table, metadata = (
                f"{_quote_identifier(database)}.{_quote_identifier(name)}",
                self._note(name),
            )
            if "sql" in metadata:
                scans = {
                    alias: f"parquet.{_quote_identifier(self._location(source_table))}"
                    for alias, source_table in metadata["tables"].items()
                }
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {table} AS {metadata['sql'].format(**scans)}"
                )
                continue
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).tableType == "EXTERNAL"
            ):
                self.spark.sql(f"DROP TABLE {table}")
            schema = StructType.fromJson(metadata)
            partition_clause = (
                f"PARTITIONED BY ({PARTITION_COLUMN})"
                if PARTITION_COLUMN in schema.names
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {{path}}",
                path=self._location(name),
            )
            if partition_clause:
                catalog.recoverPartitions(table)

    def _note(self, name: str) -> dict:
        metadata_json = files.read_marker(self.spark, self._schema_note(name))
        if not metadata_json or files.read_marker(self.spark, self._pending_note(name)):
            raise IncompleteTableError(
                f"{self.path(name)} is missing or only partly written."
            )
        return json.loads(metadata_json)

    def _location(self, name: str) -> str:
        return files.qualify_path(self.spark, self.path(name))

    def _part_path(self, name: str, partition: int) -> str:
        return f"{self.path(name)}/{PARTITION_COLUMN}={partition}"

    def _staging(self, name: str) -> str:
        return self.path(f"_staging/{name}")

    def _schema_note(self, name: str) -> str:
        return self.path(f"_schemas/{name}.json")

    def _pending_note(self, name: str) -> str:
        return f"{self._staging(name)}/_PENDING"

    def _claim(self, name: str) -> None:
        """Mark a table's folder as owned by the warehouse by writing an empty schema marker."""
        if files.exists(self.spark, self._schema_note(name)):
            return
        if files.exists(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} exists and is not a table of this warehouse."
            )
        files.write_marker(self.spark, self._schema_note(name), "")

    def _blank(self, marker_path: str) -> None:
        if files.read_marker(self.spark, marker_path):
            files.write_marker(self.spark, marker_path, "")

    def _note_schema(self, name: str, schema: StructType) -> None:
        files.write_marker(self.spark, self._schema_note(name), schema.json())


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return (
        writer.partitionBy(PARTITION_COLUMN)
        if PARTITION_COLUMN in df.columns
        else writer
    )
