"""Warehouse storage and the catalog entries that expose its tables.

A warehouse has three layers, each a catalog schema: ``stg`` holds raw imported rows, ``dw`` the
star schema, and ``rpt`` the reporting tables and views. The catalog only references the storage
location, so a new session restores all tables and views by opening the warehouse.

Sessions cache a table's file listing, so registered tables are immutable. Each version is
registered under its own table names in a fourth schema, ``store``, and readers query views. The
fact and dimension views all select from a single union view, so altering that view publishes a
load atomically across the whole star schema and all sessions.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscope import schema
from stayscope.functions.expressions import literal
from stayscope.sources.files import SharedPath
from stayscope.sources.quarantine import ACCEPTED, REFUSED
from stayscope.sources.scratch import new_scratch_path
from stayscope.sources.versions import VersionedFolder, version_number
from stayscope.sources.writing import write_parquet

LAYERS = STAGING_LAYER, STAR_LAYER, REPORTING_LAYER, STORE_LAYER = (
    "stg",
    "dw",
    "rpt",
    "store",
)

_SCHEMA_COMMENT = "attrition warehouse at "
_VIEWS = "views"


@dataclass(frozen=True)
class Table:
    """A warehouse table. Tables in the same ``unit`` are replaced in one atomic commit."""

    layer: str
    name: str
    unit: str
    columns: str
    subfolder: str = ""

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.columns.split(", "))

    def path_in(self, version_folder: str) -> str:
        return f"{version_folder}/{self.subfolder or self.name}"


_RECORD_SCHEMA = schema.ddl(schema.EMPLOYEE_COLUMNS)
_IMPORTED_SCHEMA = f"source_file string, {_RECORD_SCHEMA}"
_FINDINGS_SCHEMA = "audit string, item string, row_count bigint"
_REJECTED_SCHEMA = "source_file string, line_text string, reason string"
_CUBE_SCHEMA = (
    "department string, job_role string, over_time string, tenure_band string, employees bigint, "
    "attrition_yes bigint, attrition_rate_pct decimal(5,2), avg_monthly_income decimal(12,2)"
)

# A single write to this subfolder produces both import tables.
PARSED_LINES = "lines"

IMPORTED = Table(
    STAGING_LAYER, "imported", "import", _IMPORTED_SCHEMA, f"{PARSED_LINES}/{ACCEPTED}"
)
REJECTED_LINES = Table(
    STAGING_LAYER,
    "rejected_lines",
    "import",
    _REJECTED_SCHEMA,
    f"{PARSED_LINES}/{REFUSED}",
)
STAGING = Table(STAGING_LAYER, "employees", "staging", _RECORD_SCHEMA)
AUDIT_FINDINGS = Table(STAGING_LAYER, "audit_findings", "audit", _FINDINGS_SCHEMA)
DIM_JOB = Table(STAR_LAYER, "dim_job", "star", schema.ddl(schema.DIM_JOB_COLUMNS))
DIM_EMPLOYEE = Table(
    STAR_LAYER, "dim_employee", "star", schema.ddl(schema.DIM_EMPLOYEE_COLUMNS)
)
FACT = Table(
    STAR_LAYER, "fact_employee_snapshot", "star", schema.ddl(schema.FACT_COLUMNS)
)
QUARANTINE = Table(STAR_LAYER, "quarantine", "star", f"{_RECORD_SCHEMA}, reason string")
LOAD_REPORT = Table(STAR_LAYER, "load_report", "star", _FINDINGS_SCHEMA)
MERGED_FACTS = Table(
    STAR_LAYER, "merged_facts", "star", "snapshot_id bigint, merge_action string"
)
ATTRITION_CUBE = Table(REPORTING_LAYER, "attrition_cube", "cube", _CUBE_SCHEMA)

TABLES = (
    IMPORTED,
    REJECTED_LINES,
    STAGING,
    AUDIT_FINDINGS,
    DIM_JOB,
    DIM_EMPLOYEE,
    FACT,
    QUARANTINE,
    LOAD_REPORT,
    MERGED_FACTS,
    ATTRITION_CUBE,
)
STAR_TABLES = {"fact": FACT, "job": DIM_JOB, "employee": DIM_EMPLOYEE}


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted version of a unit's tables, not yet visible to readers."""

    spark: SparkSession
    folder: str

    def write(self, table: Table, df: DataFrame, *, append: bool = False) -> None:
        """Write ``df`` to ``table``, matching columns by name and casting to the declared types."""
        target_schema = StructType.fromDDL(table.columns)
        typed_df = df.selectExpr(*target_schema.names).to(target_schema)
        write_parquet(typed_df, table.path_in(self.folder), append=append)

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the rows written so far; later appends are not visible in it."""
        return self.spark.read.schema(table.columns).parquet(table.path_in(self.folder))


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``. A schema name ``prefix`` lets warehouses share a catalog."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"([A-Za-z_][A-Za-z0-9_]*)?", self.prefix):
            raise ValueError(f"{self.prefix!r} cannot start a schema name")

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> "Warehouse":
        """Register the latest committed tables under ``root`` and restore the published views."""
        warehouse = cls(spark, SharedPath(spark, root).absolute(), prefix)
        warehouse._require_own_names()
        for unit in dict.fromkeys(table.unit for table in TABLES):
            # Recheck after switching to avoid reverting a load that commits concurrently.
            registered_version = None
            while (
                version := warehouse._versions(unit).current()
            ) != registered_version:
                warehouse._switch(unit, version.folder)
                registered_version = version
        if warehouse.has(FACT):
            warehouse._restore_views()
        return warehouse

    def create_schema(self, layer: str) -> str:
        """Create the layer's schema if it does not exist, and return its name."""
        name = self.prefix + layer
        location = literal(f"{self.root}/schemas/{layer}")
        comment = literal(_SCHEMA_COMMENT + self.root)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT {comment} LOCATION {location}"
        )
        return name

    def name_of(self, table: Table) -> str:
        return f"{self.prefix}{table.layer}.{table.name}"

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def read_star(self) -> schema.StarSchema:
        """Read the fact and both dimension tables from the same load."""
        union_view = self._united_star
        if not self.spark.catalog.tableExists(union_view):
            return schema.StarSchema(*map(self.read, STAR_TABLES.values()))
        union_df = self.spark.table(union_view)
        dfs = (
            union_df.where(_part_predicate(table)).select(*table.types)
            for table in STAR_TABLES.values()
        )
        return schema.StarSchema(*dfs)

    def star_tables(self) -> dict[str, DataFrame]:
        """Return the fact and both dimension tables, keyed by table name."""
        return {table.name: self.read(table) for table in STAR_TABLES.values()}

    def read_view(self, view: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}{REPORTING_LAYER}.{view}")

    def published_views(self) -> dict[str, str]:
        """Return the view definitions stored by ``publish``, keyed by view name."""
        version = self._versions(_VIEWS).current()
        return version.notes["definitions"] if version else {}

    def publish(self, definitions: Mapping[str, str]) -> None:
        """Create or replace reporting views over ``{fact}``, ``{job}`` and ``{employee}``."""
        self._define_reports(definitions)
        published = self.published_views()
        if not definitions.items() <= published.items():
            with self._versions(_VIEWS).next_version(
                definitions={**published, **definitions}
            ):
                pass

    def attach(self, table: Table, path: str) -> None:
        """Register the Parquet data at ``path`` as a new external table, without copying it."""
        self.create_schema(table.layer)
        self._register(
            self.name_of(table), table, SharedPath(self.spark, path).absolute()
        )

    @contextmanager
    def replacing(self, unit: str) -> Iterator[PendingVersion]:
        """Yield a pending version that replaces the unit's tables if the block succeeds."""
        with self._versions(unit).next_version() as folder:
            yield PendingVersion(self.spark, folder)
            for table in _get_unit_tables(unit):
                SharedPath(self.spark, table.path_in(folder)).make_folder()
        self._switch(unit, folder)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite ``table``, which must be the only table in its unit."""
        if _get_unit_tables(table.unit) != [table]:
            raise ValueError(
                f"{table.name} can only be replaced with the rest of the {table.unit}"
            )
        with self.replacing(table.unit) as pending:
            pending.write(table, df)

    def _require_own_names(self) -> None:
        catalog = self.spark.catalog
        for name in (self.prefix + layer for layer in LAYERS):
            owner = (
                catalog.getDatabase(name).description
                if catalog.databaseExists(name)
                else None
            )
            if (
                owner
                and owner.startswith(_SCHEMA_COMMENT)
                and owner != _SCHEMA_COMMENT + self.root
            ):
                raise ValueError(
                    f"schema {name} belongs to the {owner}; choose another prefix"
                )

    def _versions(self, unit: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{unit}")

    @property
    def _united_star(self) -> str:
        return f"{self.prefix}{STORE_LAYER}.current_star"

    def _switch(self, unit: str, version_folder: str) -> None:
        """Register this version's tables and point the unit's views at them."""
        store_schema = self.create_schema(STORE_LAYER)
        tables = _get_unit_tables(unit)
        existing = self._names_in(store_schema)
        version = f"{unit}_{version_number(version_folder):09d}"
        versioned_names = {
            table: f"{store_schema}.{version}_{table.name}" for table in tables
        }
        for table, name in versioned_names.items():
            if name not in existing:
                self._register(name, table, table.path_in(version_folder))
        self.create_schema(tables[0].layer)
        if unit == FACT.unit:
            star_names = {
                table: versioned_names.pop(table) for table in STAR_TABLES.values()
            }
            self._define(self._united_star, _union_all_sql(star_names))
            for table in star_names:
                if not self._is_view(self.name_of(table)):
                    select_sql = (
                        f"SELECT {', '.join(table.types)} FROM {self._united_star}"
                    )
                    self._define(
                        self.name_of(table),
                        f"{select_sql} WHERE {_part_predicate(table)}",
                    )
        for table, name in versioned_names.items():
            self._define(self.name_of(table), f"SELECT * FROM {name}")
        # Keep the previous version registered for queries that are still being planned.
        older_names = sorted(
            name
            for name in existing
            if f"{store_schema}.{unit}_" < name < f"{store_schema}.{version}"
        )
        for name in older_names[: -len(tables)]:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _names_in(self, schema_name: str) -> set[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {schema_name}").collect()
        return {
            f"{schema_name}.{row.tableName}" for row in tables if not row.isTemporary
        }

    def _register(self, name: str, table: Table, path: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {name} ({table.columns}) USING parquet LOCATION {literal(path)}"
        )

    def _is_view(self, name: str) -> bool:
        schema_name, view = name.split(".")
        matches = self.spark.sql(f"SHOW VIEWS IN {schema_name} LIKE '{view}'").collect()
        return any(not row.isTemporary for row in matches)

    def _define(self, view: str, query: str) -> None:
        if self._is_view(view):
            # CREATE OR REPLACE would briefly leave the view undefined.
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            return
        if self.spark.catalog.tableExists(view):
            if self.spark.catalog.getTable(view).tableType != "EXTERNAL":
                raise ValueError(
                    f"{view} is a table that this warehouse did not attach"
                )
            # Attached tables are external, so dropping one keeps its data files.
            self.spark.sql(f"DROP TABLE {view}")
        self.spark.sql(f"CREATE VIEW {view} AS {query}")

    def _restore_views(self) -> None:
        reporting_schema = self.create_schema(REPORTING_LAYER)
        existing = self._names_in(reporting_schema)
        published = self.published_views().items()
        self._define_reports(
            {
                name: sql
                for name, sql in published
                if f"{reporting_schema}.{name}" not in existing
            }
        )

    def _define_reports(self, definitions: Mapping[str, str]) -> None:
        reporting_schema = self.create_schema(REPORTING_LAYER)
        tables = {role: self.name_of(table) for role, table in STAR_TABLES.items()}
        for name, definition in definitions.items():
            self._define(f"{reporting_schema}.{name}", definition.format(**tables))


@contextmanager
def temporary_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse in the scratch folder, and drop its schemas on exit.

    Schemas for the same root whose prefix starts with this warehouse's prefix are also dropped.
    DataFrames read inside the block stay usable until the application ends.
    """
    root = SharedPath(spark, new_scratch_path(spark, "warehouse")).absolute()
    warehouse = Warehouse(spark, root, f"stayscope_{uuid.uuid4().hex[:12]}_")
    try:
        yield warehouse
    finally:
        for (name,) in spark.sql(f"SHOW SCHEMAS LIKE '{warehouse.prefix}*'").collect():
            if spark.catalog.getDatabase(name).description == _SCHEMA_COMMENT + root:
                spark.sql(f"DROP SCHEMA {name} CASCADE")


def _get_unit_tables(unit: str) -> list[Table]:
    return [table for table in TABLES if table.unit == unit]


def _part_predicate(table: Table) -> str:
    return f"part = '{table.name}'"


def _union_all_sql(table_names: Mapping[Table, str]) -> str:
    """Build a UNION ALL of the tables. A filter on ``part`` optimizes to a single table scan."""
    types = {
        name: dtype for table in table_names for name, dtype in table.types.items()
    }

    def build_select_list(table: Table) -> str:
        return ", ".join(
            name if name in table.types else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in types.items()
        )

    return " UNION ALL ".join(
        f"SELECT '{table.name}' AS part, {build_select_list(table)} FROM {name}"
        for table, name in table_names.items()
    )
