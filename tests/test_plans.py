"""Tests for physical plan properties that matter at scale but go unnoticed on small data."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from stayscope.operators import history
from stayscope.plans.roster import Roster
from stayscope.queries.index import QUERIES
from stayscope.session import default_settings
from stayscope.sources.inputs import InputTables
from stayscope.streaming.ledger import Ledger
from tests.builders import CHANGE_SCHEMA, make_change, make_df
from tests.observing import rows_moved

ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("quality", "reporting", "risk", "analysis"))
]


@pytest.fixture(scope="module")
def tables(spark, data_root) -> InputTables:
    return InputTables(spark, str(data_root / "sf0.001"))


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return re.sub(r"#\d+L?", "", output.getvalue())


def get_query_plan(tables: InputTables, name: str, mode: str = "simple") -> str:
    return get_plan(QUERIES[name](tables.spark, tables.folder), mode)


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(tables, name):
    plan = get_query_plan(tables, name)

    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)
    # Skewed join keys are bounded by the partition count, and CSV layouts by their range.
    assert set(re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)) <= {
        "_key",
        "source_file",
    }


@pytest.mark.parametrize(
    "name", ["risk_score_action", "risk_score_segment", "retention_what_if"]
)
def test_building_risk_query_reads_no_rows(spark, tables, name):
    with rows_moved(spark) as metrics:
        QUERIES[name](spark, tables.folder)

    assert metrics.read == 0


def test_report_prunes_columns_and_aggregates_before_join(tables):
    formatted_plan = get_query_plan(tables, "attrition_by_department", "formatted")
    assert set(re.findall("ReadSchema: struct<(.*)>", formatted_plan)) == {
        "job_key:bigint,attrition:string",
        "job_key:bigint,department:string",
        "department:string",
    }

    lines = get_query_plan(tables, "attrition_by_department").splitlines()
    first_shuffle = next(
        i for i, line in enumerate(lines) if "hashpartitioning(job_key" in line
    )
    assert "partial_count" in lines[first_shuffle + 1]


def test_action_list_applies_limit_before_ranking(tables):
    plan = get_query_plan(tables, "top_high_risk_employees")

    assert plan.rindex("Window") < plan.index("TakeOrderedAndProject(limit=25")
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        "keys=[], functions=[partial_sum(count)]" in node
        for node in single_partition_inputs
    )


def test_department_top_n_applies_partial_limit_before_shuffle(tables):
    plan = get_query_plan(tables, "top_risk_per_department")

    assert plan.index("hashpartitioning(department") < plan.index(
        "row_number(), 25, Partial"
    )


def test_global_ranking_uses_no_window(tables):
    assert "Window" not in get_query_plan(tables, "risk_score_action")


def test_merge_does_not_shuffle_bucketed_roster(spark, tables, tmp_path):
    roster = Roster(spark, str(tmp_path))
    roster.start(tables.extract, buckets=8)

    plan = get_plan(
        history.merge_into_roster(
            roster.read(), history.get_latest_records(tables.changes)
        )
    )

    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_ledger_deduplication_prunes_partitions_and_pushes_down_id_range(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path), CHANGE_SCHEMA, "entered_at")
    batch = make_df(
        spark,
        [make_change(40, 1, "2025-03-01"), make_change(50, 1, "2025-03-02")],
        CHANGE_SCHEMA,
    )
    ledger.append(
        batch.union(make_df(spark, [make_change(45, 1, "2025-04-01")], CHANGE_SCHEMA))
    )

    unseen_df = ledger.unseen(batch)

    plan = get_plan(unseen_df, "formatted")
    assert {path.split("/")[-2] for path in unseen_df.inputFiles()} == {"month=202503"}
    assert "GreaterThanOrEqual(change_id,40), LessThanOrEqual(change_id,50)" in plan
    assert "ReadSchema: struct<change_id:bigint>" in plan
