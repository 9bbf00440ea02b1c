"""Extract ingestion: import CSV exports, load them into staging once, and audit them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.operators.audits import staging_findings
from stayscope.operators.csv_import import SNAKE_CASE_HEADERS, parse_exports
from stayscope.sources.csv_exports import open_export_files
from stayscope.sources.files import SharedPath
from stayscope.sources.quarantine import OUTCOME
from stayscope.sources.warehouse import (
    AUDIT_FINDINGS,
    IMPORTED,
    PARSED_LINES,
    REJECTED_LINES,
    STAGING,
    Warehouse,
)
from stayscope.sources.writing import write_parquet

log = logging.getLogger(__name__)


def import_exports(
    warehouse: Warehouse, folder: str, header_names: Sequence[str] = SNAKE_CASE_HEADERS
) -> None:
    """Import the CSV files under ``folder``, replacing the imported and rejected-lines tables.

    The files are read once. Lines matching their file's header are written to a separate partition:
    one per file is treated as the header, and any duplicates are rejected.
    """
    spark = warehouse.spark
    with open_export_files(spark, folder) as exports, warehouse.replacing(
        IMPORTED.unit
    ) as pending:
        outcome = f"IF(equals_header, 'header', {OUTCOME}) AS outcome"
        lines = parse_exports(exports, header_names).selectExpr(
            "* EXCEPT (equals_header)", outcome
        )
        write_parquet(
            lines, f"{pending.folder}/{PARSED_LINES}", partition_by=["outcome"]
        )
        header_path = f"{pending.folder}/{PARSED_LINES}/outcome=header"
        if SharedPath(spark, header_path).exists():
            header_lines = spark.read.schema(REJECTED_LINES.columns).parquet(
                header_path
            )
            duplicate_headers = header_lines.exceptAll(header_lines.distinct())
            write_parquet(
                duplicate_headers, REJECTED_LINES.path_in(pending.folder), append=True
            )


def ensure_staging_table(warehouse: Warehouse) -> None:
    """Create the empty, all-nullable staging table and its schema if the table doesn't exist."""
    if not warehouse.has(STAGING):
        with warehouse.replacing(STAGING.unit):
            log.info("created the staging table")


def needs_staging(warehouse: Warehouse) -> bool:
    """Return whether the staging table is empty, creating it if it doesn't exist."""
    ensure_staging_table(warehouse)
    return warehouse.read(STAGING).isEmpty()


def load_staging_once(warehouse: Warehouse, source_table: str | None = None) -> bool:
    """Copy a catalog table (the imported one by default) into staging; return True if copied.

    This is a no-op if the source doesn't exist or staging has rows. Columns are matched by name.
    An interrupted copy leaves staging empty, so the next run retries it.
    """
    source = source_table or warehouse.name_of(IMPORTED)
    if not needs_staging(warehouse):
        log.info("staging already has rows; nothing was loaded")
        return False
    if not warehouse.spark.catalog.tableExists(source):
        log.info("%s does not exist; nothing was loaded", source)
        return False
    warehouse.replace(STAGING, warehouse.spark.table(source))
    return True


def audit_staging(warehouse: Warehouse) -> DataFrame:
    """Run the import audits on the staging table, then persist and return the findings."""
    warehouse.replace(AUDIT_FINDINGS, staging_findings(warehouse.read(STAGING)))
    return warehouse.read(AUDIT_FINDINGS)
