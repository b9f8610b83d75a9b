"""Tests for warehouse tables: overwrites, in-place updates and recovery from a crash at any step."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from creditloom import Warehouse
from creditloom.operators.frames import literal_frame
from creditloom.storage.keyed import (
    COMPACTION_SETTING,
    AppendOnlyTable,
    MergeOnReadTable,
)
from creditloom.storage.scratch import materialize, scratch_scope, shared_folder
from creditloom.storage.warehouse import IncompleteTableError
from tests.helpers import SimulatedCrashError, physical_plan, stopping


def values(spark, *pairs):
    return literal_frame(spark, pairs, "id long, value string")


def list_data_files(warehouse):
    return set(Path(warehouse.root).rglob("*.parquet"))


def get_total_file_size(paths):
    return sum(path.stat().st_size for path in paths)


@pytest.fixture
def revised(spark, warehouse):
    table = MergeOnReadTable(warehouse, "revised", "id")
    table.start_from(lambda: values(spark, (1, "a"), (2, "b"), (3, "c")))
    return table


def test_replace_overwrites_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(5))
    assert warehouse.replace("numbers", values(spark, (1, "a"))).collect() == [(1, "a")]
    assert warehouse.tables() == ["numbers"]


def test_replace_does_not_overwrite_unmanaged_directory(spark, warehouse):
    extract_path = Path(warehouse.path("trans")) / "january.asc"
    extract_path.parent.mkdir()
    extract_path.touch()
    with pytest.raises(FileExistsError):
        warehouse.replace("trans", spark.range(1))
    assert extract_path.exists()


def test_partially_written_table_is_not_listed_or_readable(spark, warehouse):
    warehouse.replace("numbers", spark.range(5))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            "numbers", spark.range(100).filter("assert_true(id < 99) IS NULL")
        )
    assert warehouse.tables() == []
    with pytest.raises(IncompleteTableError):
        warehouse.read("numbers")


def test_recover_completes_interrupted_rewrite(spark, warehouse):
    doubled_df = warehouse.replace("numbers", spark.range(3)).select(
        (F.col("id") * 2).alias("twice")
    )
    with stopping(Warehouse, "_note_schema"), pytest.raises(SimulatedCrashError):
        warehouse.rewrite("numbers", doubled_df)
    with pytest.raises(IncompleteTableError):
        warehouse.read("numbers")
    warehouse.recover("numbers")
    assert sorted(warehouse.read("numbers").collect()) == [(0,), (2,), (4,)]


def test_pending_rewrite_is_not_applied_after_replace(spark, warehouse):
    with stopping(Warehouse, "recover"), pytest.raises(SimulatedCrashError):
        warehouse.rewrite("numbers", spark.range(9))
    warehouse.replace("numbers", spark.range(2))
    warehouse.recover("numbers")
    assert warehouse.read("numbers").count() == 2


def test_sql_on_registered_tables_returns_latest_data(spark, warehouse):
    warehouse.put_part("monthly", 7, spark.range(2))
    for num_rows in (3, 4):
        warehouse.replace("order", spark.range(num_rows))
        warehouse.register("registered")
        assert spark.sql("SELECT * FROM registered.order").count() == num_rows
    assert spark.table("registered.monthly").count() == 2


def test_upserts_are_immediately_visible_and_compaction_is_transparent(
    spark, warehouse, revised
):
    warehouse.register("live")

    def assert_content(*expected_rows):
        assert sorted(spark.sql("SELECT * FROM live.revised").collect()) == list(
            expected_rows
        )
        assert sorted(
            Warehouse(spark, warehouse.root).read("revised").collect()
        ) == list(expected_rows)

    assert_content((1, "a"), (2, "b"), (3, "c"))
    revised.upsert(
        values(spark, (1, "new"), (4, "added")), removing=values(spark, (2, ""))
    )
    assert_content((1, "new"), (3, "c"), (4, "added"))
    revised.upsert(
        values(spark, (1, None), (2, "back")), removing=values(spark, (4, ""))
    )
    assert_content((1, None), (2, "back"), (3, "c"))
    revised.compact()
    assert_content((1, None), (2, "back"), (3, "c"))
    assert warehouse.tables() == ["revised"]


def test_sparse_upsert_writes_small_delta_until_compaction_threshold(
    spark, warehouse, configure
):
    configure({COMPACTION_SETTING: 0})
    base_df = spark.range(50_000, numPartitions=2).withColumn("value", F.xxhash64("id"))
    table = MergeOnReadTable(warehouse, "large", "id")
    table.start_from(lambda: base_df)
    initial_files = list_data_files(warehouse)
    table.upsert(base_df.filter("id % 1000 = 0").withColumn("value", F.lit(0)))
    assert initial_files < list_data_files(warehouse)
    assert (
        get_total_file_size(list_data_files(warehouse) - initial_files)
        < get_total_file_size(initial_files) / 50
    )

    table.upsert(base_df.filter("id % 2 = 1"))
    assert not initial_files & list_data_files(warehouse)
    assert table.read().selectExpr("count(*)", "count_if(value = 0)").first() == (
        50_000,
        50,
    )


@pytest.mark.parametrize("call", [1, 2])
def test_next_writer_completes_interrupted_compaction(spark, revised, call):
    revised.upsert(values(spark, (1, "new")), removing=values(spark, (2, "")))
    with stopping(Warehouse, "_note_schema", call), pytest.raises(SimulatedCrashError):
        revised.compact()
    revised.start_from(lambda: values(spark))
    assert sorted(revised.read().collect()) == [(1, "new"), (3, "c")]


def test_orphaned_files_from_killed_append_are_never_committed(spark, warehouse):
    table = AppendOnlyTable(warehouse, "growing", "id")
    df = values(spark, (1, "once"))
    table.prepare(df)
    task_output_dir = "_temporary/0/task_202001010000000000_0001_m_000000"
    df.write.parquet(f"{warehouse.path('growing')}/{task_output_dir}")
    table.insert_new(df)
    assert table.read().count() == 1


def test_append_only_table_deduplicates_inserts_and_pushes_down_key_ranges(
    spark, warehouse
):
    df = spark.range(-62, 63).selectExpr(
        "shiftleft(bigint(signum(id)), int(abs(id))) AS id"
    )
    table = AppendOnlyTable(warehouse, "growing", "id")
    table.prepare(df)
    table.insert_new(df.filter("id > 0").union(df.filter("id > 9")))
    table.insert_new(df)
    assert sorted(table.read().collect()) == df.collect()
    assert "GreaterThanOrEqual(id,4)" in physical_plan(
        table.matching(spark.range(4, 5))
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    [output_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in output_file


def test_scratch_scope_removes_only_its_own_directories(spark):
    shared_dir = Path(shared_folder(spark))
    existing_df = materialize(spark.range(3))
    initial_dirs = set(shared_dir.iterdir())
    with scratch_scope():
        materialize(existing_df)
        assert set(shared_dir.iterdir()) > initial_dirs
    assert set(shared_dir.iterdir()) == initial_dirs


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_shared_folder_rejects_local_filesystem_on_cluster(master):
    conf = {"spark.sql.warehouse.dir": "file:/home/analyst/spark-warehouse"}
    session = Mock(conf=conf)
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    conf["spark.sql.warehouse.dir"] = "hdfs:///tables"
    assert shared_folder(session) == "hdfs:///tables"
