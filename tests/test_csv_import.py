"""Tests for CSV import. The malformed lines and headers are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from stayscope.operators import csv_import
from stayscope.operators.csv_import import CAMEL_CASE_HEADERS
from stayscope.plans.staging import import_exports
from stayscope.queries.index import QUERIES
from stayscope.schema import EMPLOYEE_COLUMNS
from stayscope.session import default_settings
from stayscope.sources.compression import read_decompressed_chunks
from stayscope.sources.csv_exports import archive_file_id, unpack_archive
from stayscope.sources.warehouse import IMPORTED, REJECTED_LINES
from tests.builders import (
    ARCHIVE_SCHEMA,
    BYTE_ORDER_MARK,
    make_archive_rows,
    make_csv_lines,
    employee,
    make_df,
    write_export,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql
from tests.observing import rows_moved

CODECS = ("none", "gzip", "deflate", "bzip2", "snappy", "lz4")


def read_imported_rows(warehouse) -> list[dict]:
    imported_df = (
        warehouse.read(IMPORTED).select(*EMPLOYEE_COLUMNS).orderBy("employee_number")
    )
    return [row.asDict() for row in imported_df.collect()]


def read_rejection_reasons(warehouse) -> dict[str, str]:
    return dict(warehouse.read(REJECTED_LINES).select("line_text", "reason").collect())


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    employees = [
        employee(1, department=' Tax, "Legal" ', education_field=None),
        employee(2**40, age=-4, gender="Größe"),
        employee(2**40 + 1, over_time="Yes      "),
    ]
    write_export(tmp_path, "plain.csv", make_csv_lines(employees[:1]))
    header, line = make_csv_lines(
        employees[1:2], ["remarks", *reversed(EMPLOYEE_COLUMNS)], quote_all=True
    )
    windows_lines = [BYTE_ORDER_MARK + header.upper(), "", line]
    write_export(tmp_path / "a b", "other.csv", windows_lines, line_end="\r\n")
    compressed = gzip.compress("\n".join(make_csv_lines(employees[2:])).encode())
    (tmp_path / "packed.csv.gz").write_bytes(compressed)

    import_exports(warehouse, str(tmp_path))

    assert read_imported_rows(warehouse) == employees
    assert read_rejection_reasons(warehouse) == {}


def write_compressed(spark, output_dir, lines: list[str], codec: str) -> None:
    lines_df = spark.sql(
        "SELECT explode(:lines)", {"lines": F.array(*map(F.lit, lines))}
    )
    lines_df.coalesce(1).write.text(str(output_dir), compression=codec)


def test_imports_files_with_each_spark_compression_codec(spark, warehouse, tmp_path):
    employees = [employee(number) for number in range(1, len(CODECS) + 1)]
    for record, codec in zip(employees, CODECS):
        write_compressed(spark, tmp_path / codec, make_csv_lines([record]), codec)

    import_exports(warehouse, str(tmp_path))

    assert read_imported_rows(warehouse) == employees
    assert read_rejection_reasons(warehouse) == {}


@pytest.mark.parametrize("codec", CODECS)
def test_decompresses_spark_output_across_block_and_chunk_boundaries(
    spark, tmp_path, codec
):
    lines = ["short", ",".join(map(str, range(100_000))), "last"]
    write_compressed(spark, tmp_path / "text", lines, codec)
    (part_file,) = (tmp_path / "text").glob("part-*")

    assert (
        b"".join(read_decompressed_chunks(part_file.as_uri())).decode().splitlines()
        == lines
    )


def test_malformed_lines_are_stored_with_rejection_reasons(warehouse, tmp_path):
    header, valid, fraction, overflow, too_long = make_csv_lines(
        [
            employee(1, age=" +41 "),
            employee(2, age="12.5", job_level="\t1"),
            employee(2**63, daily_rate=2**31),
            employee(4, over_time="Sometimes"),
        ]
    )
    expected = {
        fraction: "bad value in age,job_level",
        overflow: "bad value in employee_number,daily_rate",
        too_long: "bad value in over_time",
        valid + ",": "36 fields instead of 35",
        "records,4": "2 fields instead of 35",
        " ": "1 fields instead of 35",
        '"' + valid: "broken quoting",
    }
    write_export(tmp_path, "export.csv", [header, valid, *expected, header, valid])

    import_exports(warehouse, str(tmp_path))

    assert read_imported_rows(warehouse) == [employee(1, age=41)] * 2
    actual = read_rejection_reasons(warehouse)
    assert actual.pop(header).startswith("bad value in employee_number,age,")
    assert actual == expected


def test_invalid_header_rejects_entire_file(warehouse, tmp_path):
    missing_column_lines = make_csv_lines(
        [employee(1)], [c for c in EMPLOYEE_COLUMNS if c not in ("age", "gender")]
    )
    duplicate_column_lines = make_csv_lines(
        [employee(2)], [*EMPLOYEE_COLUMNS, "over18"]
    )
    header, unquoted_line = make_csv_lines([employee(3)])
    write_export(tmp_path, "lacking.csv", missing_column_lines)
    write_export(tmp_path, "repeating.csv", duplicate_column_lines)
    write_export(tmp_path, "broken.csv", ['"' + header, unquoted_line])

    import_exports(warehouse, str(tmp_path))

    assert read_imported_rows(warehouse) == []
    assert read_rejection_reasons(warehouse) == {
        missing_column_lines[1]: "header lacks age,gender",
        duplicate_column_lines[1]: "header repeats over18",
        unquoted_line: "header has broken quoting",
    }


def test_camel_case_headers_are_opt_in(warehouse, tmp_path):
    header, line = make_csv_lines([employee(1)])
    write_export(tmp_path, "export.csv", [header.title().replace("_", ""), line])

    import_exports(warehouse, str(tmp_path))
    assert read_imported_rows(warehouse) == []

    import_exports(warehouse, str(tmp_path), CAMEL_CASE_HEADERS)
    assert read_imported_rows(warehouse) == [employee(1)]


def test_file_header_applies_to_all_input_splits(spark, warehouse, tmp_path):
    employees = [employee(number) for number in range(500)]
    write_export(tmp_path, "long.csv", make_csv_lines(employees))

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        import_exports(warehouse, str(tmp_path))

    assert len(warehouse.read(IMPORTED).inputFiles()) > 5
    assert read_imported_rows(warehouse) == employees
    assert read_rejection_reasons(warehouse) == {}


def test_large_archived_export_unpacks_into_parts_without_data_loss(
    spark, warehouse, tmp_path
):
    employees = [employee(number, job_role="a\rb") for number in range(25)]
    archive_df = make_df(
        spark, make_archive_rows({-7: make_csv_lines(employees)})[::-1], ARCHIVE_SCHEMA
    )

    unpack_archive(archive_df, str(tmp_path / "files"), lines_per_part=10)
    import_exports(warehouse, str(tmp_path / "files"))

    assert len(list(tmp_path.glob("files/*/*/*.txt"))) == 3
    assert read_imported_rows(warehouse) == employees
    assert warehouse.read(IMPORTED).selectExpr(
        archive_file_id()
    ).distinct().collect() == [(-7,)]


def test_multi_file_import_scans_once_without_shuffling_lines(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_import, "FILES_PER_GROUP", 8)
    employees = [employee(number) for number in range(10_000)]
    for file_index in range(20):
        columns = [*EMPLOYEE_COLUMNS[file_index:], *EMPLOYEE_COLUMNS[:file_index]]
        write_export(
            tmp_path,
            f"{file_index} é.csv",
            make_csv_lines(employees[file_index::20], columns),
        )

    no_broadcasts = default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, rows_moved(spark) as metrics:
        import_exports(warehouse, str(tmp_path))

    assert (
        read_imported_rows(warehouse) == employees
        and read_rejection_reasons(warehouse) == {}
    )
    assert len(employees) < metrics.read < 1.05 * len(employees)
    assert metrics.shuffled < 0.02 * len(employees)


@pytest.mark.parametrize(
    "name", ["csv_ingest", "csv_rejected_lines", "check_types_and_lengths"]
)
def test_manually_edited_exports_are_validated_per_line(
    spark, data_root, tmp_path, name
):
    tables_dir = write_tables(tmp_path)
    edited_bytes = (data_root / "sf0.01/employee_csv_edited.parquet").read_bytes()
    (tmp_path / "employee_csv.parquet").write_bytes(edited_bytes)

    assert_matches_reference_sql(
        name, QUERIES[name](spark, tables_dir).toArrow(), tables_dir
    )
