"""Import, staging and star schema refresh queries, each run in an isolated warehouse."""

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import literal, explode_rows
from stayscope.operators import audits, dimensions, merges, screening
from stayscope.plans import incremental, load, refresh, staging, views
from stayscope.schema import EMPLOYEE_COLUMNS, StarSchema
from stayscope.sources.csv_exports import archive_file_id, unpack_archive
from stayscope.sources.inputs import EXTRACT, InputTables
from stayscope.sources.quarantine import write_partitioned_by_outcome
from stayscope.sources.scratch import materialized, new_scratch_path, working_folder
from stayscope.sources.warehouse import (
    IMPORTED,
    MERGED_FACTS,
    REJECTED_LINES,
    STAGING,
    Table,
    Warehouse,
    temporary_warehouse,
)
from stayscope.sources.writing import write_parquet

log = logging.getLogger(__name__)


class _SimulatedFailure(Exception):
    """Raised to interrupt a load so that recovery can be tested."""


def _import_archive(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    with temporary_warehouse(spark) as warehouse, working_folder(
        spark, "exports"
    ) as folder:
        unpack_archive(InputTables(spark, data_dir).csv_archive, folder)
        staging.import_exports(warehouse, folder)
        return warehouse.read(table)


def _rebuild_star(spark: SparkSession, data_dir: str) -> StarSchema:
    with temporary_warehouse(spark) as warehouse:
        refresh.refresh_star(warehouse, InputTables(spark, data_dir).extract)
        return warehouse.read_star()


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV exports as files, import them, and return the accepted rows."""
    imported_df = _import_archive(spark, data_dir, IMPORTED)
    return imported_df.selectExpr(f"{archive_file_id()} AS file_id", *EMPLOYEE_COLUMNS)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV lines and their rejection reasons, for reporting upstream."""
    rejected_df = _import_archive(spark, data_dir, REJECTED_LINES)
    return rejected_df.selectExpr(
        f"{archive_file_id()} AS file_id", "line_text", "reason"
    )


def staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the staging table, and return each column's type and non-null count."""
    with InputTables(spark, data_dir).warehouse_with_import() as warehouse:
        staging.load_staging_once(warehouse)
        staging_df = warehouse.read(STAGING)
    return staging_df.selectExpr(
        explode_rows(
            {
                "column_name": literal(name),
                "data_type": literal(dtype),
                "filled": f"count({name})",
            }
            for name, dtype in staging_df.dtypes
        )
    )


def staging_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the idempotent load once before the import and twice after; return the staging table."""
    tables = InputTables(spark, data_dir)
    with temporary_warehouse(spark) as warehouse:
        staging.load_staging_once(warehouse)
        warehouse.attach(IMPORTED, tables.path(EXTRACT))
        staging.load_staging_once(warehouse)
        staging.load_staging_once(warehouse)
        return warehouse.read(STAGING)


def stage_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extract and return the results of the four import audits."""
    with InputTables(spark, data_dir).warehouse_with_import() as warehouse:
        staging.load_staging_once(warehouse)
        return staging.audit_staging(warehouse)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the extract and return the facts joined to both dimensions."""
    return dimensions.denormalize(_rebuild_star(spark, data_dir), one_fact_each=True)


def fact_employee_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the extract and return its fact table."""
    return _rebuild_star(spark, data_dir).fact


def unloadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that a full refresh would quarantine, with rejection reasons."""
    return screening.get_rejected_rows(InputTables(spark, data_dir).extract)


def warehouse_refresh_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the existing star schema from the full extract, then from its valid rows.

    Both loads are all-or-nothing. Returns the status and table row counts after each attempt.
    """
    tables = InputTables(spark, data_dir)

    def attempt_load(
        warehouse: Warehouse, attempt_number: int, source_df: DataFrame
    ) -> DataFrame:
        status, bad_row_count = "loaded", 0
        try:
            refresh.refresh_star_strict(warehouse, source_df)
        except refresh.LoadRejectedError as error:
            log.warning("load %d was refused: %s", attempt_number, error)
            status, bad_row_count = "refused", error.bad_rows
        row_counts_df = audits.table_counts(warehouse.star_tables())
        return materialized(row_counts_df).selectExpr(
            f"{attempt_number} AS attempt",
            "table_name",
            f"'{status}' AS status",
            f"{bad_row_count}L AS bad_rows",
            "row_count",
        )

    with temporary_warehouse(spark) as warehouse, working_folder(
        spark, "screened"
    ) as folder:
        refresh.copy_star(warehouse, tables.star)
        first_attempt_df = attempt_load(warehouse, 1, tables.extract)
        valid_df = write_partitioned_by_outcome(
            screening.with_rejection_reason(tables.extract), folder
        ).accepted
        return first_attempt_df.union(attempt_load(warehouse, 2, valid_df))


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into a copy of the existing star schema and return each fact's outcome."""
    tables = InputTables(spark, data_dir)
    with temporary_warehouse(spark) as warehouse:
        refresh.copy_star(warehouse, tables.star)
        incremental.merge_star(warehouse, tables.extract)
        return merges.build_merge_result(
            warehouse.read_star(), warehouse.read(MERGED_FACTS)
        )


def csv_to_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports end to end and return the published executive summary."""
    with temporary_warehouse(spark) as warehouse, working_folder(
        spark, "exports"
    ) as folder:
        unpack_archive(InputTables(spark, data_dir).csv_archive, folder)
        load.load_exports(warehouse, folder)
        return warehouse.read_view("v_executive_summary")


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load before the fact table is written, then rerun it.

    The rerun uses a new catalog prefix, so it relies only on persisted state. Returns the
    department view that it publishes.
    """

    def fail_after_dimensions(step: str) -> None:
        if step == "dimensions":
            raise _SimulatedFailure

    with InputTables(spark, data_dir).warehouse_with_import() as warehouse:
        with suppress(_SimulatedFailure):
            load.load_imported(warehouse, after_step=fail_after_dimensions)
        reopened_warehouse = Warehouse.open(
            spark, warehouse.root, f"{warehouse.prefix}restarted_"
        )
        load.load_imported(reopened_warehouse)
        return reopened_warehouse.read_view("v_attrition_by_department")


def reopen_stored_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a persisted warehouse's action list before and after another session rebuilds it.

    The reader uses its own session and catalog prefix, and opens the warehouse by path alone.
    """
    tables = InputTables(spark, data_dir)
    with temporary_warehouse(spark) as warehouse:
        refresh.copy_star(warehouse, tables.star)
        views.publish_views(warehouse)
        reader = Warehouse.open(
            spark.newSession(), warehouse.root, f"{warehouse.prefix}reader_"
        )
        snapshots_path = new_scratch_path(spark, "readings")

        def snapshot_view(number: int) -> None:
            df = reader.read_view("v_top_high_risk_employees")
            write_parquet(
                df.selectExpr(f"{number} AS reading", "*"), snapshots_path, append=True
            )

        snapshot_view(1)
        refresh.refresh_star(
            Warehouse(spark, reader.root, reader.prefix), tables.extract
        )
        snapshot_view(2)
        return spark.read.parquet(snapshots_path)
