"""Readers for the input tables, each stored as a Parquet file or folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscope import schema
from stayscope.sources.warehouse import (
    IMPORTED,
    STAR_TABLES,
    Warehouse,
    temporary_warehouse,
)

EXTRACT = "employee_raw"
CSV_ARCHIVE = "employee_csv"
CHANGES = "employee_changes"
EXISTING_STAR_TABLES = {"fact": "dw_fact", "job": "dw_job", "employee": "dw_employee"}


@dataclass(frozen=True)
class InputTables:
    """Reads each input table on demand, using its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def extract(self) -> DataFrame:
        """The latest employee extract, typed but not cleaned."""
        return self._read(EXTRACT, schema.ddl(schema.EMPLOYEE_COLUMNS))

    @property
    def csv_archive(self) -> DataFrame:
        """Archived CSV exports, one row per line; line 1 of each file is its header."""
        return self._read(
            CSV_ARCHIVE, "file_id bigint, line_no bigint, line_text string"
        )

    @property
    def changes(self) -> DataFrame:
        """The change feed, with the full employee record after each hire, raise, move or exit."""
        return self._read(CHANGES, schema.ddl(schema.CHANGE_COLUMNS))

    @property
    def fact(self) -> DataFrame:
        return self._read(EXISTING_STAR_TABLES["fact"], schema.ddl(schema.FACT_COLUMNS))

    @property
    def job(self) -> DataFrame:
        return self._read(
            EXISTING_STAR_TABLES["job"], schema.ddl(schema.DIM_JOB_COLUMNS)
        )

    @property
    def employee(self) -> DataFrame:
        return self._read(
            EXISTING_STAR_TABLES["employee"], schema.ddl(schema.DIM_EMPLOYEE_COLUMNS)
        )

    @property
    def star(self) -> schema.StarSchema:
        """The existing star schema, loaded from an earlier extract."""
        return schema.StarSchema(self.fact, self.job, self.employee)

    def star_tables(self) -> dict[str, DataFrame]:
        """Return the existing fact and dimension tables, keyed by table name."""
        return {
            EXISTING_STAR_TABLES[role]: df for role, df in self.star._asdict().items()
        }

    @contextmanager
    def standing_warehouse(self, *roles: str) -> Iterator[Warehouse]:
        """Yield a temporary warehouse with the existing tables for ``roles`` (default: all)."""
        with temporary_warehouse(self.spark) as warehouse:
            for role in roles or EXISTING_STAR_TABLES:
                warehouse.attach(
                    STAR_TABLES[role], self.path(EXISTING_STAR_TABLES[role])
                )
            yield warehouse

    @contextmanager
    def warehouse_with_import(self) -> Iterator[Warehouse]:
        """Yield a temporary warehouse with the extract attached as its imported table."""
        with temporary_warehouse(self.spark) as warehouse:
            warehouse.attach(IMPORTED, self.path(EXTRACT))
            yield warehouse

    def _read(self, table: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(self.path(table))
