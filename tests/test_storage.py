"""Tests for versioned tables, scratch folders and warehouse catalog entries."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from stayscope.session import default_settings, run_concurrently
from stayscope.sources.files import ManagedFolder, SharedPath
from stayscope.sources.scratch import get_scratch_root, working_folder
from stayscope.sources.versions import VersionedTable
from stayscope.sources.warehouse import FACT, STAGING, Warehouse, temporary_warehouse
from tests.builders import employee, make_df
from tests.comparing import collect_sorted


def test_table_can_be_replaced_with_dataframe_derived_from_itself(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"), source="test")

    reopened = VersionedTable(spark, str(tmp_path))
    assert collect_sorted(reopened.read()) == [(10,), (11,)]
    assert reopened.current().notes["source"] == "test"


def test_failed_write_preserves_current_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))

    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
        )

    assert collect_sorted(table.read()) == [(0,)]
    table.replace(spark.range(5, 6))
    assert collect_sorted(table.read()) == [(5,)]


def test_cleanup_only_removes_versions_from_same_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        table.replace(spark.range(1))

    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000004",
        "v000005",
    ]


def test_reading_unwritten_table_raises_without_initial_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()
    assert (
        collect_sorted(
            VersionedTable(spark, str(tmp_path), initially="id bigint").read()
        )
        == []
    )


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_working_folder_is_under_scratch_root_and_removed_on_exit(spark):
    with working_folder(spark, "test") as folder:
        assert folder.startswith(get_scratch_root(spark) + "/")
        spark.range(1).write.parquet(folder)
        assert SharedPath(spark, folder).exists()
    assert not SharedPath(spark, folder).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    settings = {"spark.checkpoint.dir": "hdfs://shared/"}
    assert (
        get_scratch_root(SimpleNamespace(sparkContext=context, conf=settings))
        == "hdfs://shared"
    )


def test_warehouse_can_be_reopened_from_root_path_alone(spark, tmp_path):
    root = str(Path(tmp_path, "HR's files 100%"))
    Warehouse.open(spark, root, "first_").replace(
        STAGING, make_df(spark, [employee(1)])
    )

    reopened = Warehouse.open(spark, root, "second_")

    assert spark.table("second_stg.employees").first().asDict() == employee(1)
    assert not reopened.has(FACT)


def test_temporary_warehouse_drops_schemas_but_keeps_results_readable(spark):
    with temporary_warehouse(spark) as warehouse:
        for number in range(4):
            warehouse.replace(STAGING, make_df(spark, [employee(number)]))
        staging_df = warehouse.read(STAGING)
        assert (
            spark.sql(f"SHOW TABLES IN {warehouse.prefix}store")
            .where("NOT isTemporary")
            .count()
            == 2
        )

    assert spark.catalog.listDatabases(f"{warehouse.prefix}*") == []
    assert staging_df.first().asDict() == employee(3)


def test_two_locations_cannot_share_schema_prefix(spark, warehouse, tmp_path):
    warehouse.create_schema(STAGING.layer)

    with pytest.raises(ValueError, match="another prefix"):
        Warehouse.open(spark, str(tmp_path), warehouse.prefix)


def test_missing_column_raises_instead_of_filling_with_nulls(spark, warehouse):
    with pytest.raises(AnalysisException, match="age"):
        warehouse.replace(STAGING, make_df(spark, [employee(1)]).drop("age"))
    assert not warehouse.has(STAGING)


def test_fact_table_cannot_be_replaced_without_dimensions(spark, warehouse):
    with pytest.raises(ValueError, match="star"):
        warehouse.replace(FACT, spark.range(1))


def test_invalid_schema_prefix_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="schema name"):
        Warehouse.open(spark, str(tmp_path), "a-b")


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {partitions_key: "3", unset_key: "5"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
