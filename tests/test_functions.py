"""Unit tests for business rule expressions."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stayscope.functions import risk
from stayscope.functions.csv_fields import split_fields
from stayscope.functions.expressions import literal
from stayscope.functions.ratios import percent, safe_divide, wilson_interval
from stayscope.functions.tenure import tenure_band
from stayscope.functions.text import HAS_LEFT, IS_CURRENT, canonical, cleaned, folded
from tests.builders import NO_BREAK_SPACE, make_csv_line, employee, make_df


def evaluate(spark, expression: str, schema: str, values: list) -> list:
    rows = (
        make_df(spark, [(value,) for value in values], schema)
        .selectExpr(expression)
        .collect()
    )
    return [value for (value,) in rows]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (percent("1", "32"), "3.13"),
        (percent("23", "4000"), "0.58"),
        (percent("5", "5"), "100.00"),
        (percent("49999999", "1000000000001"), "0.00"),
        (percent("0", "0"), None),
        (safe_divide("23", "40"), "0.58"),
        (safe_divide("-23", "40"), "-0.58"),
        (safe_divide("50", "10001"), "0.00"),
        (safe_divide("9000000000000000000", "1000000000000"), "9000000.00"),
    ],
)
def test_quotients_are_rounded_once_half_away_from_zero(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == (
        expected and Decimal(expected)
    )


def test_percent_is_exact_for_small_denominators(spark):
    pairs_df = spark.range(1, 201).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for whole, part, actual in pairs_df.selectExpr(
        "*", percent("part", "whole")
    ).collect():
        assert actual == (Decimal(100 * part) / whole).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_wilson_interval_matches_reference_values_and_reaches_zero_and_one(spark):
    def compute_interval(successes: int, trials: int) -> tuple:
        bounds = wilson_interval(str(successes), str(trials))
        return tuple(spark.sql(f"SELECT {', '.join(bounds)}").first())

    assert compute_interval(81, 263) == pytest.approx((0.2553, 0.3662), abs=1e-4)
    assert compute_interval(0, 7)[0] == 0
    assert compute_interval(7, 7)[1] == 1


def test_tenure_band_bounds_are_inclusive(spark):
    bands = {
        "<1 year": [-3, 0],
        "1-2 years": [1, 2],
        "3-5 years": [3, 5],
        "6-10 years": [6, 10],
        "10+ years": [11, 99],
    }
    for band, years in bands.items():
        assert evaluate(spark, tenure_band(), "years_at_company int", years) == [
            band,
            band,
        ]


def test_risk_buckets_start_at_thirty_and_sixty(spark):
    buckets = evaluate(
        spark, risk.risk_bucket(), "risk_score int", [0, 29, 30, 59, 60, 90]
    )
    assert buckets == ["Low", "Low", "Medium", "Medium", "High", "High"]


def test_action_score_excludes_environment_and_invalid_values_score_zero(spark):
    rating_columns = (
        "job_satisfaction",
        "work_life_balance",
        "environment_satisfaction",
    )
    employees = [
        employee(
            1, over_time="YES ", years_at_company=-1, **dict.fromkeys(rating_columns, 2)
        ),
        employee(2, years_at_company=2, **dict.fromkeys(rating_columns, 0)),
        employee(
            3, over_time=None, years_at_company=None, **dict.fromkeys(rating_columns)
        ),
        employee(4, environment_satisfaction=1, years_at_company=1),
    ]
    scores_df = make_df(spark, employees).selectExpr(
        risk.risk_score(),
        risk.risk_score(risk.ACTION_RULES),
        risk.risk_reasons(risk.ACTION_RULES),
    )
    assert scores_df.collect() == [
        (90, 80, "over_time,job_satisfaction,work_life_balance,years_at_company"),
        (0, 0, ""),
        (0, 0, ""),
        (20, 10, "years_at_company"),
    ]


def test_text_normalization_trims_only_ascii_spaces(spark):
    labels = [" Été ", "Sales\t", f"Sales{NO_BREAK_SPACE}", "  "]
    schema = "department string"
    assert evaluate(spark, cleaned("department"), schema, labels) == [
        "Été",
        *labels[1:3],
        "",
    ]
    assert evaluate(spark, folded("department"), schema, labels[:1]) == [" été"]
    assert evaluate(spark, canonical("department"), schema, labels[:1]) == ["été"]
    assert evaluate(
        spark, cleaned("education_field"), "education_field string", ["  "]
    ) == [None]


def test_unknown_attrition_label_is_neither_leaver_nor_current(spark):
    labels = ["yes ", "NO", "On notice"]
    assert evaluate(spark, HAS_LEFT, "attrition string", labels) == [True, False, False]
    assert evaluate(spark, IS_CURRENT, "attrition string", labels) == [
        False,
        True,
        False,
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(alphabet="'\"\\${}%_n \né"), min_size=1, max_size=20))
@example(["${spark.app.name}", "\\%"])
def test_sql_literal_round_trips_special_characters(spark, texts):
    assert (
        spark.sql(f"SELECT array({', '.join(map(literal, texts))})").first()[0] == texts
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(alphabet='", aé\\'), min_size=1), min_size=1),
    st.booleans(),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quote_all):
    lines = [make_csv_line(fields, quote_all) for fields in records]
    actual = evaluate(spark, split_fields("line"), "line string", lines)
    assert [
        [field.replace('""', '"') for field in fields] for fields in actual
    ] == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"open,b', 'a"b,c', '"a"b,c', 'a, "b"', '"""']
    assert evaluate(spark, split_fields("line"), "line string", lines) == [None] * len(
        lines
    )


def test_split_fields_handles_multi_megabyte_field(spark):
    content = 'word, ""word"" ' * 200_000
    actual = evaluate(spark, split_fields("line"), "line string", [f'a,"{content}"'])
    assert actual == [["a", content]]
