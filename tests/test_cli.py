"""In-process tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from stayscope.cli import main
from stayscope.queries.index import QUERIES
from tests.builders import (
    CHANGE_SCHEMA,
    make_arrow_table,
    make_change,
    make_csv_lines,
    employee,
    make_small_company,
    write_export,
)
from tests.comparing import assert_matches_reference_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_writes_full_result(data_root, tmp_path):
    tables_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")

    assert (
        main(
            ["query", "tenure_banding", "--tables", tables_dir, "--output", output_dir]
        )
        == 0
    )

    assert_matches_reference_sql(
        "tenure_banding", pq.read_table(output_dir), tables_dir
    )


def test_load_strict_rejection_view_and_stream_end_to_end(tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    valid_exports = write_export(
        tmp_path / "first", "all.csv", make_csv_lines(make_small_company())
    )
    invalid_exports = write_export(
        tmp_path / "second", "all.csv", make_csv_lines([employee(1), employee(1)])
    )
    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table([make_change(1, 12, "2025-01-01")], CHANGE_SCHEMA),
        tmp_path / "feed/1.parquet",
    )

    assert main(["load", "--exports", valid_exports, *warehouse_args]) == 0
    assert "5091.75" in capsys.readouterr().out

    assert (
        main(
            [
                "load",
                "--exports",
                invalid_exports,
                "--restage",
                "--strict",
                *warehouse_args,
            ]
        )
        == 1
    )
    assert "unique employee_number" in capsys.readouterr().err

    reader_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        "cli_reader_",
    ]
    assert (
        main(
            [
                "view",
                "v_top_high_risk_employees",
                *reader_args,
                "--output",
                str(tmp_path / "list"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "list").num_rows == 8
    with pytest.raises(SystemExit, match="no view"):
        main(["view", "v_unknown", *reader_args])

    stream_args = [
        "--feed",
        str(tmp_path / "feed"),
        "--output",
        str(tmp_path / "stream"),
    ]
    assert main(["stream", "facts", *stream_args, *warehouse_args]) == 0
    (fact,) = pq.read_table(tmp_path / "stream/facts").to_pylist()
    assert fact["employee_key"] is not None


def test_fact_stream_requires_warehouse(tmp_path):
    with pytest.raises(SystemExit):
        main(["stream", "facts", "--feed", str(tmp_path), "--output", str(tmp_path)])
