"""Builders for small test inputs. All people and values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stayscope import schema
from stayscope.schema import (
    EMPLOYEE_COLUMNS,
    JOB_ATTRIBUTES,
    RATINGS,
    TEXT_COLUMNS,
    StarSchema,
)
from stayscope.sources.inputs import CHANGES, CSV_ARCHIVE, EXTRACT, EXISTING_STAR_TABLES

BYTE_ORDER_MARK = chr(0xFEFF)
NO_BREAK_SPACE = chr(0xA0)

RECORD_SCHEMA = schema.ddl(EMPLOYEE_COLUMNS)
CHANGE_SCHEMA = schema.ddl(schema.CHANGE_COLUMNS)
ARCHIVE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
STAR_SCHEMAS = {
    "fact": schema.ddl(schema.FACT_COLUMNS),
    "job": schema.ddl(schema.DIM_JOB_COLUMNS),
    "employee": schema.ddl(schema.DIM_EMPLOYEE_COLUMNS),
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def employee(number: int | None, **overrides) -> dict:
    """Build a valid record for an active employee with no risk points, then apply ``overrides``."""
    defaults = {
        column: "X" if column in TEXT_COLUMNS else 3 for column in EMPLOYEE_COLUMNS
    }
    return (
        defaults
        | {"employee_number": number, "attrition": "No", "over_time": "No"}
        | overrides
    )


def make_change(
    change_id: int, number: int | None, effective_iso: str | None, **overrides
) -> dict:
    """Build a change record whose ``entered_at`` defaults to its effective time."""
    effective_at = datetime.fromisoformat(effective_iso) if effective_iso else None
    timestamps = {
        "effective_at": effective_at,
        "entered_at": effective_at or datetime(2025, 1, 1),
    }
    return {"change_id": change_id} | timestamps | employee(number, **overrides)


def make_arrow_table(rows: Iterable[dict | tuple], ddl: str) -> pa.Table:
    fields = [column.split() for column in ddl.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], ddl: str = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def make_star_rows(records: Sequence[dict]) -> dict[str, list[dict]]:
    """Split records into star schema rows without cleaning, so each spelling is a separate job."""
    job_keys: dict[tuple, int] = {}
    keyed_rows = []
    for key, record in enumerate(records, start=1):
        job = tuple(record[column] for column in JOB_ATTRIBUTES)
        job_key = job_keys.setdefault(job, len(job_keys) + 1)
        keyed_rows.append(
            record | {"snapshot_id": key, "employee_key": key, "job_key": job_key}
        )
    jobs = [
        dict(zip(JOB_ATTRIBUTES, job), job_key=key) for job, key in job_keys.items()
    ]
    return {
        "fact": [dict(row) for row in keyed_rows],
        "job": jobs,
        "employee": keyed_rows,
    }


def make_star(spark: SparkSession, records: Sequence[dict]) -> StarSchema:
    tables = make_star_rows(records)
    return StarSchema(
        **{
            role: make_df(spark, tables[role], ddl)
            for role, ddl in STAR_SCHEMAS.items()
        }
    )


def make_csv_line(values: Iterable, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_csv_lines(
    records: Iterable[dict],
    columns: Sequence[str] = EMPLOYEE_COLUMNS,
    quote_all: bool = False,
) -> list[str]:
    """Return a CSV header followed by one line per record."""
    rows = [
        columns,
        *([record.get(column) for column in columns] for record in records),
    ]
    return [make_csv_line(values, quote_all) for values in rows]


def make_archive_rows(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_export(
    output_dir: Path, filename: str, lines: Iterable[str], line_end: str = "\n"
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / filename).write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return str(output_dir)


def write_tables(
    output_dir: Path, extract=(), archive=(), changes=(), star=None
) -> str:
    """Write all six input tables as Parquet. Omitted tables are written empty."""
    star = star or make_star_rows([])
    tables = {
        EXTRACT: make_arrow_table(extract, RECORD_SCHEMA),
        CSV_ARCHIVE: make_arrow_table(archive, ARCHIVE_SCHEMA),
        CHANGES: make_arrow_table(changes, CHANGE_SCHEMA),
        **{
            EXISTING_STAR_TABLES[role]: make_arrow_table(star[role], ddl)
            for role, ddl in STAR_SCHEMAS.items()
        },
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_small_company() -> list[dict]:
    """Build twelve employees that cover every tenure band and risk bucket boundary."""
    columns = (
        "attrition department job_role over_time education_field years_at_company monthly_income"
        " job_satisfaction work_life_balance environment_satisfaction"
    ).split()
    rows = [
        ("No", "Sales", "Associate", "Yes", "Arts", 0, 2000, 1, 1, 1),
        ("No", "Sales", "Associate", "Yes", "Arts", 2, 3000, 2, 3, 2),
        ("No", " Sales ", "Associate", "Yes", "Arts", 3, 2500, 3, 2, 3),
        ("No", "Sales", "Manager", "Yes", None, 5, 9000, 3, 3, 3),
        ("No", "Sales", "Manager", "Yes", "", 6, 9000, 4, 4, 4),
        ("No", "Engineering", "Analyst", "No", "Science", 1, 4000, 3, 3, 1),
        ("No", "Engineering", "Analyst", "No", "Science", 10, 6000, 4, 4, 4),
        (" No", "Engineering", "Manager", "No", "  ", 11, 12000, 2, 4, 4),
        ("Yes", "sales", "Associate", "Yes", "Arts", 0, 2100, 1, 2, 1),
        ("yes", "Engineering", "Analyst", "Yes", "Science", 1, 3500, 2, 1, 3),
        ("Yes", "Engineering", "Analyst", "No", "Science", 10, 5000, 3, 3, 3),
        ("Unknown", "People", "Associate", "No", "Business", 4, 3001, 3, 3, 3),
    ]
    return [
        employee(number, **dict(zip(columns, row)))
        for number, row in enumerate(rows, 1)
    ]


class DirtyDataGenerator:
    """Generates seeded tables that are far dirtier than real data, to cover every edge case."""

    LABELS = {
        "attrition": ["No"] * 5 + ["Yes"] * 3 + ["Unknown"],
        "over_time": ["No", "No", "Yes", "Yes", "n/a"],
        "department": ["Sales", "Sales", "Qualité, R&D", "O'Hare ${desk}", "海外", ""],
        "job_role": ["Clerk", "Clerk", 'Agent "Night"', "Lead\\2"],
        "business_travel": ["Never", "Weekly"],
        "education_field": ["Law", "Économie", "", None],
        "gender": ["Female", "Male"],
        "marital_status": ["Married", "Single"],
    }
    NUMBERS = {
        **{rating: [1, 2, 3, 4] * 3 + [0, 9] for rating in RATINGS},
        "age": [17, 25, 39, 40, 124],
        "job_level": [1, 1, 2],
        "stock_option_level": [0, 1],
        "years_at_company": [-1, 0, 1, 2, 3, 5, 6, 10, 11, 99],
        "total_working_years": [0, 5, 30],
        "monthly_income": [
            -70_000,
            -1,
            0,
            2500,
            2500,
            2501,
            4000,
            65_535,
            65_536,
            2**31 - 1,
        ],
        "standard_hours": [40, 38, None],
    }
    EMPLOYEE_NUMBERS = [-(2**63), -1, 0, 2**31, 2**40, 2**63 - 1, *range(1, 400)]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def record(self, number: int | None, null_rate: float = 0) -> dict:
        choice = self.random.choice
        values = {column: choice(options) for column, options in self.NUMBERS.items()}
        for column, labels in self.LABELS.items():
            label = choice(labels)
            if label is not None and self.random.random() < 0.25:
                padding = choice(
                    ["{} ", "{} ", " {}", "{}", "{}\t", "{}" + NO_BREAK_SPACE]
                )
                label = padding.format(choice([label, label.upper(), label.lower()]))
            values[column] = label
        return {
            column: None if self.random.random() < null_rate else value
            for column, value in employee(number, **values).items()
        }

    def star(self, records: Sequence[dict]) -> dict[str, list[dict]]:
        """Build a star schema with orphaned facts, unused jobs and employees with several facts."""
        tables = make_star_rows(records)
        for fact in self.random.sample(tables["fact"], 40):
            foreign_key = self.random.choice(["employee_key", "job_key"])
            fact[foreign_key] = self.random.choice([-5, 1, 2, 3])
        return tables

    def extract(self, unchanged: Sequence[dict]) -> list[dict]:
        numbers = self.random.choices(self.EMPLOYEE_NUMBERS, k=150) + list(
            range(900, 960)
        )
        records = [
            *unchanged,
            *(self.record(number, null_rate=0.006) for number in numbers),
        ]
        return records + self.random.sample(records, 10) + [self.record(None)] * 2

    def changes(self, count: int = 900) -> list[dict]:
        """Generate skewed changes (a third for one employee) with tied and DST-gap timestamps."""
        choice = self.random.choice
        days = [
            "2024-12-29",
            "2025-01-31",
            "2025-02-01",
            "2025-03-09",
            "2025-06-30",
            "2025-11-02",
        ]
        rows = []
        for change_id in self.random.sample(range(-50, 5000), count):
            number = (
                1
                if len(rows) % 3 == 0
                else choice([*self.EMPLOYEE_NUMBERS[:90], 7000, None])
            )
            minutes = choice([0, 0, self.random.randrange(300)])
            effective_at = datetime.fromisoformat(choice(days)) + timedelta(
                minutes=minutes
            )
            delay = timedelta(
                hours=choice([0, 1, 168, 168, 2500]), microseconds=choice([0, 1])
            )
            record = self.record(number, null_rate=0.01)
            if number == 1 and len(rows) >= 9 and choice([True, True, False]):
                record = {
                    column: rows[choice([0, 0, 3])][column]
                    for column in EMPLOYEE_COLUMNS
                }
            timestamps = {
                "effective_at": choice([effective_at] * 30 + [None]),
                "entered_at": effective_at + delay,
            }
            rows.append({"change_id": change_id} | timestamps | record)
        return rows + self.random.sample(rows, count // 10)

    def archive(self) -> list[tuple]:
        """Generate archived CSV exports with every kind of defect. The corruption is synthetic."""
        choice = self.random.choice
        numeric_edge_cases = [
            " 7 ",
            "+7",
            "-0",
            "007",
            "\t7",
            "7.0",
            "1e3",
            " ",
            "+",
            "٣",
            str(2**31),
        ]
        files = {}
        for file_id in range(-1, 7):
            records = [
                self.record(file_id * 100 + number, 0.004) for number in range(40)
            ]
            for record in self.random.sample(records, 12):
                record[choice(["age", "employee_number", "over18"])] = choice(
                    numeric_edge_cases
                )
                record["remarks"] = 'said "fine", twice ' * 200
            columns = self.random.sample([*EMPLOYEE_COLUMNS, "remarks"], 36)
            if file_id in (4, 5):
                columns = [*columns, "age"] if file_id == 4 else sorted(columns)[2:]
            header, *lines = make_csv_lines(
                records, columns, quote_all=file_id % 2 == 0
            )
            bad_lines = [
                "",
                " ",
                header,
                lines[0],
                lines[1][:-9],
                lines[2] + ",",
                f'x"{lines[3]}',
            ]
            header = choice(["", BYTE_ORDER_MARK]) + choice([header, header.upper()])
            files[file_id] = [header, *lines, *bad_lines]
        return [row for row in make_archive_rows(files) if row[:2] != (6, 1)]

    def write(self, output_dir: Path) -> str:
        employees = [self.record(number) for number in self.EMPLOYEE_NUMBERS]
        extract = self.extract(self.random.sample(employees, 120))
        return write_tables(
            output_dir, extract, self.archive(), self.changes(), self.star(employees)
        )
