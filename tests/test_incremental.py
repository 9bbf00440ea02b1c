"""Tests for incremental merges into stored dimensions and the roster."""

import random
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from stayscope.operators import merges
from stayscope.plans import incremental, refresh
from stayscope.plans.roster import Roster
from stayscope.schema import StarSchema
from stayscope.session import default_settings
from stayscope.sources.quarantine import write_partitioned_by_outcome
from stayscope.sources.versions import VersionedTable
from stayscope.sources.warehouse import MERGED_FACTS, QUARANTINE
from tests.builders import CHANGE_SCHEMA, make_change, employee, make_df, make_star
from tests.comparing import collect_sorted
from tests.observing import rows_moved

EXTRACT = [
    employee(1, age=10),
    employee(2, age=20),
    employee(3),
    employee(3),
    employee(None),
]
CHANGES = [
    make_change(1, 1, "2025-02-01", age=11),
    make_change(3, 1, "2025-05-01", age=None),
    make_change(2, 1, "2025-05-01", age=12, entered_at=datetime(2025, 8, 1)),
    make_change(4, 1, "2025-03-01", age=14, entered_at=datetime(2025, 8, 2)),
    make_change(5, 9, "2025-08-01", age=90),
    make_change(6, 2, None, age=21),
]
FINAL_ROSTER = [(1, None, 3), (2, 20, None), (9, 90, 5)]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: VersionedTable(spark, str(tmp_path / name))


def read_ages(roster: Roster) -> list[tuple]:
    return collect_sorted(roster.read().select("employee_number", "age", "change_id"))


def test_upsert_employees_is_idempotent(spark, table):
    dimension = table("employees")
    quarantine = table("quarantine")
    dimension.replace(
        make_star(spark, [employee(10), employee(20), employee(30)]).employee
    )
    updates = [
        employee(10, gender=" X "),
        employee(20, gender="x"),
        employee(30, age=None),
    ]
    extract_df = make_df(spark, [*updates, employee(40)])

    incremental.upsert_employees(dimension, quarantine, extract_df)
    merged_df = dimension.read()
    incremental.upsert_employees(dimension, quarantine, extract_df)

    assert collect_sorted(
        merged_df.select("employee_key", "employee_number", "gender", "merge_action")
    ) == [
        (1, 10, "X", "unchanged"),
        (2, 20, "x", "updated"),
        (3, 30, "X", "unchanged"),
        (4, 40, "X", "inserted"),
    ]
    assert collect_sorted(dimension.read()) == [
        (*row[:-1], "unchanged") for row in collect_sorted(merged_df)
    ]
    assert collect_sorted(quarantine.read().select("employee_number", "reason")) == [
        (30, "null in age")
    ]


def test_failed_upsert_leaves_dimension_unchanged(spark, table, monkeypatch):
    dimension = table("employees")
    dimension.replace(make_star(spark, [employee(10)]).employee)
    before = collect_sorted(dimension.read())
    monkeypatch.setattr(
        merges,
        "merge_employees",
        lambda existing_df, _: existing_df.where("raise_error('lost') IS NULL"),
    )

    with pytest.raises(SparkRuntimeException):
        incremental.upsert_employees(
            dimension, table("quarantine"), make_df(spark, [employee(20)])
        )

    assert collect_sorted(dimension.read()) == before


def test_new_jobs_are_appended_once_using_existing_dimension_labels(spark, table):
    dimension = table("jobs")
    existing_df = make_star(
        spark, [employee(1, department="sales", education_field=None)]
    ).job
    dimension.replace(existing_df)
    extract_df = make_df(
        spark,
        [
            employee(1, department=" SALES", education_field=""),
            employee(2, department="SALES", education_field="law"),
            employee(3, department="Sales", education_field="Law "),
            employee(4, department="Unloadable", age=None),
        ],
    )

    appended_df = incremental.append_jobs(dimension, extract_df)

    assert collect_sorted(appended_df) == [(2, "sales", "X", 3, "X", "No", "Law", 2)]
    assert incremental.append_jobs(dimension, extract_df).isEmpty()
    assert collect_sorted(dimension.read()) == collect_sorted(
        existing_df
    ) + collect_sorted(appended_df.drop("employees"))


def test_merge_star_skips_orphaned_keys_and_is_idempotent_and_atomic(
    spark, warehouse, monkeypatch
):
    fact, dim_job, dim_employee = make_star(
        spark, [employee(10), employee(20), employee(30, job_level=9)]
    )
    refresh.copy_star(
        warehouse,
        StarSchema(
            fact, dim_job.where("job_key < 2"), dim_employee.where("employee_key < 3")
        ),
    )
    extract_df = make_df(
        spark, [employee(10, age=50), employee(20, age=None), employee(40, job_level=9)]
    )

    def read_star_rows() -> list[list[tuple]]:
        return [collect_sorted(df) for df in warehouse.read_star()]

    incremental.merge_star(warehouse, extract_df)

    result_df = merges.build_merge_result(
        warehouse.read_star(), warehouse.read(MERGED_FACTS)
    )
    assert collect_sorted(result_df.select(*result_df.columns[:6], "merge_action")) == [
        (None, 4, 4, 3, 40, 3, "inserted"),
        (1, 1, 1, 1, 10, 50, "replaced"),
        (2, 2, 2, 1, 20, 3, "kept"),
        (3, 3, 3, 2, None, None, "kept"),
    ]
    assert collect_sorted(warehouse.read(QUARANTINE).select("reason")) == [
        ("null in age",)
    ]
    merged_rows = read_star_rows()
    incremental.merge_star(warehouse, extract_df)
    assert read_star_rows() == merged_rows

    original_unseen_jobs = merges.unseen_jobs
    monkeypatch.setattr(
        merges, "unseen_jobs", lambda *dfs: original_unseen_jobs(*dfs).limit(0)
    )
    with pytest.raises(refresh.LoadVerificationError, match="job_key"):
        incremental.merge_star(warehouse, make_df(spark, [employee(50, job_level=7)]))
    assert read_star_rows() == merged_rows


def test_merge_star_shuffle_is_bounded_without_broadcast(spark, warehouse):
    num_employees = 1000
    refresh.copy_star(
        warehouse, make_star(spark, [employee(n) for n in range(num_employees)])
    )
    extract_df = make_df(spark, [employee(n, age=50) for n in range(num_employees)])

    with default_settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        incremental.merge_star(warehouse, extract_df)

    result_df = merges.build_merge_result(
        warehouse.read_star(), warehouse.read(MERGED_FACTS)
    )
    assert (
        collect_sorted(result_df.select("age", "merge_action"))
        == [(50, "replaced")] * num_employees
    )
    assert metrics.shuffled < 19 * num_employees


def test_merge_result_shuffles_fact_values_once(spark):
    num_employees, label_bytes = 500, 2000
    # Use random labels that don't compress so that they dominate the shuffle size.
    labels = (
        random.Random(n).randbytes(label_bytes // 2).hex() for n in range(num_employees)
    )
    fact, dim_job, dim_employee = make_star(
        spark, [employee(n, attrition=label) for n, label in enumerate(labels)]
    )
    actions_df = fact.selectExpr("snapshot_id", "'replaced' AS merge_action")

    with default_settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        actual = merges.build_merge_result(
            StarSchema(fact, dim_job.hint("broadcast"), dim_employee), actions_df
        ).collect()

    assert [row.merge_action for row in actual] == ["replaced"] * num_employees
    assert metrics.shuffled_bytes < 1.5 * num_employees * label_bytes


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_merge_action_applies_per_fact_row_not_per_employee(spark, settings):
    fact, dim_job, dim_employee = make_star(spark, [employee(n) for n in range(5)])
    employee_key_expr = "CASE WHEN snapshot_id < 3 THEN 1L WHEN snapshot_id = 3 THEN 3L END AS employee_key"
    star = StarSchema(
        fact.selectExpr("* EXCEPT (employee_key)", employee_key_expr),
        dim_job,
        dim_employee,
    )
    action_rows = [(2, "replaced"), (3, "inserted"), (5, "inserted")]
    actions_df = make_df(spark, action_rows, MERGED_FACTS.columns)

    with default_settings(spark, settings):
        result_df = merges.build_merge_result(star, actions_df)
        actual = collect_sorted(
            result_df.select("snapshot_id", "old_snapshot_id", "merge_action")
        )

    assert actual == [
        (1, 1, "kept"),
        (2, 2, "replaced"),
        (3, None, "inserted"),
        (4, 4, "kept"),
        (5, None, "inserted"),
    ]


def test_write_partitioned_by_outcome_avoids_sort(spark, tmp_path):
    validated_df = spark.range(1000).selectExpr(
        "id", "IF(id % 10 = 0, 'tenth', NULL) AS reason"
    )

    with rows_moved(spark) as metrics:
        result = write_partitioned_by_outcome(validated_df, str(tmp_path / "rows"))

    assert (result.accepted.count(), result.refused.count()) == (900, 100)
    assert (metrics.written, metrics.buffered) == (1000, 0)


def test_roster_resumes_after_failure_and_detects_late_arriving_changes(
    spark, tmp_path
):
    def open_roster() -> Roster:
        roster = Roster(spark, str(tmp_path))
        roster.start(make_df(spark, EXTRACT))
        return roster

    def simulate_failure(_: str) -> None:
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        open_roster().catch_up(make_df(spark, CHANGES, CHANGE_SCHEMA), simulate_failure)
    assert read_ages(open_roster()) == [(1, 11, 1), (2, 20, None)]

    merged_quarters = []
    open_roster().catch_up(
        make_df(spark, CHANGES, CHANGE_SCHEMA), merged_quarters.append
    )
    assert merged_quarters == ["2025Q2", "2025Q3"]
    assert read_ages(open_roster()) == FINAL_ROSTER

    open_roster().catch_up(
        make_df(spark, [*CHANGES, make_change(7, 2, "2025-04-01")], CHANGE_SCHEMA),
        merged_quarters.append,
    )
    assert merged_quarters == ["2025Q2", "2025Q3", "2025Q2"]
    assert read_ages(open_roster())[1] == (2, 3, 7)


@pytest.mark.parametrize("buckets", [3, 11])
def test_roster_merge_is_order_independent_and_idempotent(spark, tmp_path, buckets):
    roster = Roster(spark, str(tmp_path))
    unchanged_employees = [employee(number) for number in range(100, 300)]
    roster.start(make_df(spark, EXTRACT + unchanged_employees), buckets)

    for batch in (CHANGES[2:], CHANGES[1:2], CHANGES[2:], CHANGES[:1]):
        roster.merge(make_df(spark, batch, CHANGE_SCHEMA))

    expected = FINAL_ROSTER + [(number, 3, None) for number in range(100, 300)]
    assert read_ages(roster) == expected
    roster.compact()
    assert read_ages(roster) == expected
    assert len(roster.read().inputFiles()) == buckets


def test_roster_defers_compaction_until_pending_batch_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stayscope.plans.roster.MAX_WAITING_BATCHES", 3)
    roster = Roster(spark, str(tmp_path))
    roster.start(
        make_df(spark, [employee(number) for number in range(1000)]), buckets=16
    )
    batch_df = make_df(spark, CHANGES[:1], CHANGE_SCHEMA)

    with rows_moved(spark) as metrics:
        roster.catch_up(batch_df)

    assert metrics.written == 1 and metrics.read < 10
    reopened = Roster(spark, str(tmp_path))
    merged_quarters = []
    reopened.catch_up(batch_df, merged_quarters.append)
    assert merged_quarters == [] and read_ages(reopened)[:2] == [
        (0, 3, None),
        (1, 11, 1),
    ]

    for _ in range(2):
        reopened.merge(make_df(spark, CHANGES[4:5], CHANGE_SCHEMA))
    reopened.catch_up(batch_df, merged_quarters.append)
    assert merged_quarters == [] and len(reopened.read().inputFiles()) == 16
    assert [row for row in read_ages(reopened) if row[2]] == [(1, 11, 1), (9, 90, 5)]
