"""Tests for the built-in queries against reference SQL, on sample, dirty and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from stayscope.operators import joins
from stayscope.queries.index import QUERIES
from stayscope.schema import JOB_ATTRIBUTES
from tests.builders import DirtyDataGenerator, write_tables
from tests.comparing import connect_duckdb


@dataclass
class QueryResults:
    folder: str
    running: dict[str, Future]

    def __getitem__(self, name: str) -> pa.Table:
        return self.running[name].result()

    def sql(self, name: str, statement: str) -> list[tuple]:
        """Run SQL over the input tables and the query's ``result``."""
        return (
            connect_duckdb(self.folder)
            .register("result", self[name])
            .sql(statement)
            .fetchall()
        )


@pytest.fixture(scope="module", params=["sample", "messy", "salted", "empty"])
def results(request, spark, data_root, tmp_path_factory) -> Iterator[QueryResults]:
    """Run the selected tests' queries concurrently, since no single query saturates the cores.

    'salted' simulates large-scale joins on dirty tables: automatic broadcast joins are disabled,
    and any key with at least three rows is treated as skewed.
    """
    folder = {
        "sample": lambda: str(data_root / "sf0.01"),
        "messy": lambda: DirtyDataGenerator(seed=1).write(
            tmp_path_factory.mktemp("messy")
        ),
        "salted": lambda: DirtyDataGenerator(seed=2).write(
            tmp_path_factory.mktemp("salted")
        ),
        "empty": lambda: write_tables(tmp_path_factory.mktemp("empty")),
    }[request.param]()
    selected_queries = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
        and test.callspec.params["results"] == request.param
    )

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        if request.param == "salted":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return QUERIES[name](session, folder).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        if request.param == "salted":
            for setting, value in {"SAMPLE_ONE_IN": 1, "MIN_SHARE_ROWS": 2}.items():
                patch.setattr(joins, setting, value)
        yield QueryResults(
            folder, {name: pool.submit(run_query, name) for name in selected_queries}
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("dim_job", "job_key"),
        ("dim_employee", "employee_key"),
        ("fact_employee_snapshot", "snapshot_id"),
        ("warehouse_refresh", "snapshot_id"),
        ("warehouse_refresh", "employee_key"),
    ],
)
def test_surrogate_keys_are_consecutive_from_one(results, name, key):
    keys = results[name][key].to_pylist()
    assert sorted(keys) == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("name", ["warehouse_refresh"])
def test_job_keys_map_one_to_one_to_jobs(results, name):
    jobs = results.sql(
        name, f"SELECT DISTINCT job_key, ({', '.join(JOB_ATTRIBUTES)}) FROM result"
    )
    assert sorted(key for key, _ in jobs) == list(
        range(1, len({job for _, job in jobs}) + 1)
    )


@pytest.mark.parametrize(
    ("name", "key", "table", "new_rows"),
    [
        (
            "dim_employee_upsert",
            "employee_key",
            "dw_employee",
            "merge_action = 'inserted'",
        ),
        ("dim_job_append", "job_key", "dw_job", "true"),
    ],
)
def test_new_surrogate_keys_continue_from_existing_max(
    results, name, key, table, new_rows
):
    max_key_sql = f"(SELECT coalesce(max({key}), 0) FROM {table})"
    offsets = results.sql(
        name, f"SELECT {key} - {max_key_sql} FROM result WHERE {new_rows} ORDER BY 1"
    )
    assert [offset for (offset,) in offsets] == list(range(1, len(offsets) + 1))


@pytest.mark.parametrize("name", ["dim_employee_upsert"])
def test_upsert_preserves_existing_employee_keys(results, name):
    select_keys = "SELECT employee_number, employee_key FROM"
    assert (
        results.sql(name, f"{select_keys} dw_employee EXCEPT {select_keys} result")
        == []
    )


@pytest.mark.parametrize("name", ["approx_changed_employees"])
def test_approx_distinct_employee_counts_are_within_five_percent(results, name):
    estimates = results.sql(
        name,
        """SELECT any_value(approx_employees), count(DISTINCT employee_number)
           FROM result AS r JOIN employee_changes AS c
             ON (r.month_start IS NULL OR r.month_start = date_trunc('month', effective_at))
            AND (r.department IS NULL
                 OR r.department = coalesce(lower(trim(c.department, ' ')), ''))
           WHERE effective_at IS NOT NULL
           GROUP BY r.month_start, r.department""",
    )
    assert len(estimates) == results[name].num_rows
    assert all(
        abs(estimate - exact) <= max(3, 0.05 * exact) for estimate, exact in estimates
    )


@pytest.mark.parametrize("name", ["approx_income_percentiles"])
@pytest.mark.parametrize("percentile", [10, 50, 90])
def test_approx_percentiles_are_observed_incomes_within_rank_tolerance(
    results, name, percentile
):
    ranks = results.sql(
        name,
        f"""SELECT count(*), count_if(monthly_income < p{percentile}_income),
                   count_if(monthly_income <= p{percentile}_income)
            FROM dw_fact JOIN dw_job AS j USING (job_key) JOIN result AS r
              ON lower(r.department) = lower(rtrim(j.department, ' '))
             AND has_left = (lower(rtrim(attrition, ' ')) = 'yes')
            GROUP BY r.department, has_left""",
    )
    assert len(ranks) == results[name].num_rows
    for group_size, num_below, num_at_or_below in ranks:
        assert num_below < num_at_or_below
        assert num_below <= (percentile + 1) / 100 * group_size + 1
        assert num_at_or_below >= (percentile - 1) / 100 * group_size - 1
