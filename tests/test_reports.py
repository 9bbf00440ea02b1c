"""Tests for the standard reports and their views against hand-computed expected values."""

from collections.abc import Iterator
from contextlib import suppress
from itertools import count

import pytest

from stayscope.functions.risk import Rule
from stayscope.operators import reports
from stayscope.plans import refresh, views
from stayscope.sources.warehouse import (
    ATTRITION_CUBE,
    DIM_JOB,
    FACT,
    Warehouse,
    temporary_warehouse,
)
from tests.builders import employee, make_df, make_small_company, make_star
from tests.comparing import collect_sorted

TENURE_BANDS = [
    "1-2 years|3|1|33.33",
    "10+ years|1|0|0.00",
    "3-5 years|3|0|0.00",
    "6-10 years|3|1|33.33",
    "<1 year|2|1|50.00",
]
SMALL_COMPANY_VIEWS = {
    "v_attrition_overall": ["12|3|25.00"],
    "v_attrition_by_department": [
        "Engineering|5|2|40.00",
        "People|1|0|0.00",
        "Sales|6|1|16.67",
    ],
    "v_attrition_by_jobrole": [
        "Engineering|Analyst|4|2|50.00",
        "Engineering|Manager|1|0|0.00",
        "People|Associate|1|0|0.00",
        "Sales|Associate|4|1|25.00",
        "Sales|Manager|2|0|0.00",
    ],
    "v_attrition_by_overtime": ["No|5|1|20.00", "Yes|7|2|28.57"],
    "v_attrition_by_tenure_band": TENURE_BANDS,
    "v_executive_summary": ["12|3|25.00|5091.75|4.42|2.75|2.58"],
    "v_key_driver_department_role": [],
    "v_key_driver_overtime": ["No|5|1|20.00|3.00|3.40", "Yes|7|2|28.57|2.29|2.29"],
    "v_key_driver_tenure_band": TENURE_BANDS,
    "v_risk_segments_current_employees": [
        "High|2|75.00|2500.00|1.00",
        "Low|3|13.33|7333.33|7.33",
        "Medium|3|36.67|6833.33|4.67",
    ],
    "v_top_high_risk_employees": [
        "1|Sales|Associate|Yes|0|2000|1|1|80|1",
        "2|Sales|Associate|Yes|2|3000|2|3|50|2",
        "3|Sales|Associate|Yes|3|2500|3|2|50|2",
        "4|Sales|Manager|Yes|5|9000|3|3|30|3",
        "5|Sales|Manager|Yes|6|9000|4|4|30|3",
        "6|Engineering|Analyst|No|1|4000|3|3|10|5",
        "7|Engineering|Analyst|No|10|6000|4|4|0|6",
        "8|Engineering|Manager|No|11|12000|2|4|20|4",
    ],
}


@pytest.fixture(scope="module")
def published(spark) -> Iterator[Warehouse]:
    with temporary_warehouse(spark) as warehouse:
        refresh.refresh_star(warehouse, make_df(spark, make_small_company()))
        views.publish_views(warehouse)
        views.publish_views(warehouse)
        yield warehouse


@pytest.mark.parametrize("view", views.ALL_VIEWS)
def test_view_matches_expected_values(published, view):
    lines = [
        "|".join(map(str, row)) for row in collect_sorted(published.read_view(view))
    ]
    assert lines == SMALL_COMPANY_VIEWS[view]


def test_briefing_is_sorted_and_fully_exported(spark, published):
    briefing = views.read_executive_briefing(published)

    assert [row.over_time for row in briefing["overtime_ranked"].collect()] == [
        "Yes",
        "No",
    ]
    bands = [row.tenure_band for row in briefing["tenure_ranked"].collect()]
    assert bands == ["1-2 years", "3-5 years", "6-10 years", "<1 year", "10+ years"]

    export_path = views.export_briefing(published)
    for name, report in briefing.items():
        assert collect_sorted(
            spark.read.parquet(f"{export_path}/{name}")
        ) == collect_sorted(report)


def test_views_reflect_table_updates_without_republishing(spark, warehouse):
    refresh.copy_star(warehouse, make_star(spark, [employee(1, department="Old")]))
    views.publish_views(warehouse, views.KPI_VIEWS)
    assert collect_sorted(warehouse.read_view("v_attrition_by_department")) == [
        ("Old", 1, 0, 0)
    ]

    refresh.copy_star(
        warehouse, make_star(spark, [employee(1, department="New", attrition="Yes")])
    )

    assert collect_sorted(warehouse.read_view("v_attrition_by_department")) == [
        ("New", 1, 1, 100)
    ]


def test_star_swap_is_atomic_for_other_sessions_when_any_ddl_fails(
    spark, warehouse, monkeypatch
):
    old_star = make_star(
        spark, [employee(1, department="A"), employee(2, department="B")]
    )
    new_star = make_star(spark, [employee(n, department="DCC"[n]) for n in range(3)])
    refresh.copy_star(warehouse, old_star)
    views.publish_views(warehouse, views.KPI_VIEWS)
    reader_session = spark.newSession()
    original_sql = spark.sql
    join_clause = (
        f"{warehouse.name_of(FACT)} JOIN {warehouse.name_of(DIM_JOB)} USING (job_key)"
    )

    def read_department_counts() -> list[tuple]:
        view_df = reader_session.table(
            f"{warehouse.prefix}rpt.v_attrition_by_department"
        )
        table_counts = collect_sorted(
            reader_session.sql(
                f"SELECT department, count(*) FROM {join_clause} GROUP BY ALL"
            )
        )
        assert collect_sorted(view_df.select("department", "employees")) == table_counts
        return table_counts

    def load_fails_after(num_allowed_ddl: int) -> bool:
        ddl_counter = count()

        def failing_sql(statement: str, **tables):
            if (
                statement.startswith(("CREATE TABLE", "ALTER", "DROP"))
                and next(ddl_counter) == num_allowed_ddl
            ):
                raise ConnectionError
            return original_sql(statement, **tables)

        with monkeypatch.context() as patch, suppress(ConnectionError):
            patch.setattr(spark, "sql", failing_sql)
            refresh.copy_star(warehouse, new_star)
            return False
        return True

    old_counts = [("A", 1), ("B", 1)]
    new_counts = [("C", 2), ("D", 1)]
    attempts = count()
    assert read_department_counts() == old_counts
    while load_fails_after(next(attempts)):
        assert read_department_counts() in (old_counts, new_counts)
    assert read_department_counts() == new_counts and next(attempts) > 3


def test_reopening_warehouse_restores_views_without_reloading(spark, published):
    reopened = Warehouse.open(
        spark.newSession(), published.root, f"{published.prefix}later_"
    )

    assert list(reopened.published_views()) == list(views.ALL_VIEWS)
    action_list = "v_top_high_risk_employees"
    assert collect_sorted(reopened.read_view(action_list)) == collect_sorted(
        published.read_view(action_list)
    )
    plan = (
        reopened.read_view("v_attrition_overall")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "struct<attrition:string>" in plan


def test_republishing_cube_overwrites_rows(spark, warehouse):
    for department in ("Old", "New"):
        refresh.copy_star(
            warehouse, make_star(spark, [employee(1, department=department)])
        )
        views.publish_cube(warehouse)

    cube = warehouse.read(ATTRITION_CUBE)
    assert collect_sorted(cube.groupBy("department").count()) == [(None, 8), ("New", 8)]


def test_group_requires_fifteen_employees_after_label_normalisation(spark):
    roles = ["Small"] * 14 + ["big"] * 8 + ["BIG "] * 7
    star = make_star(
        spark, [employee(number, job_role=role) for number, role in enumerate(roles)]
    )

    assert collect_sorted(reports.KEY_DRIVER_DEPARTMENT_ROLES.run(*star)) == [
        ("X", "BIG", 15, 0, 0)
    ]


def test_action_list_breaks_ties_by_lowest_employee_number(spark):
    star = make_star(spark, [employee(number) for number in range(30, 0, -1)])

    action_list_df = reports.ACTION_LIST.run(*star).select(
        "employee_number", "risk_rank", "list_position"
    )

    assert action_list_df.collect() == [(number, 1, number) for number in range(1, 26)]


def test_equal_rates_are_ordered_by_descending_group_size(spark):
    sizes = {"a": 1, "b": 2, "c": 1}
    employees = [
        employee(0, job_role=role) for role, size in sizes.items() for _ in range(size)
    ]
    roles = reports.ATTRITION_BY_JOBROLE.run(*make_star(spark, employees))

    top_roles = reports.top_department_roles(roles, size=2)

    assert top_roles.select("job_role", "list_position").collect() == [
        ("b", 1),
        ("a", 2),
    ]


def test_reports_accept_custom_grouping_columns_and_rules(spark):
    employees = [employee(1, distance_from_home=80, education_field=None), employee(2)]
    star = make_star(spark, employees)
    long_commute_rules = [Rule("distance_from_home", "distance_from_home > 50", 60)]

    by_field = reports.attrition_by_job(["education_field"]).run(*star)
    segments = reports.risk_segments(long_commute_rules).run(*star)

    assert collect_sorted(by_field) == [(None, 1, 0, 0), ("X", 1, 0, 0)]
    assert collect_sorted(segments.select("risk_bucket", "employees")) == [
        ("High", 1),
        ("Low", 1),
    ]


def test_report_does_not_unpersist_cached_input(spark):
    fact = make_star(spark, [employee(1)]).fact.cache()
    reports.ATTRITION_OVERALL.run(fact).collect()

    assert fact.storageLevel.useMemory
    fact.unpersist()
