"""Month-end workforce snapshots and summaries, both as originally reported and as restated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.expressions import named_columns, struct
from stayscope.functions.ratios import percent
from stayscope.functions.text import canonical
from stayscope.operators.grouping import group_by_with_empty_groups, get_latest_rows
from stayscope.operators.history import (
    CHANGE_ORDER,
    EFFECTIVE_MONTH,
    build_initial_roster,
    filter_valid_changes,
)
from stayscope.operators.joins import find_skewed_keys
from stayscope.operators.packed_records import RecordPacking
from stayscope.operators.reports import EXECUTIVE_MEANS
from stayscope.operators.screening import IS_COMPLETE
from stayscope.schema import EMPLOYEE_COLUMNS
from stayscope.sources.scratch import materialized

# The first month by the end of which a change was both effective and entered.
KNOWN_MONTH = "trunc(CAST(greatest(effective_at, entered_at) AS date), 'month')"

_IN_SPAN = "(month_start >= since) IS NOT FALSE AND (month_start < until) IS NOT FALSE"
_SUMMARY_COLUMNS = (
    "employee_number",
    "attrition",
    *(mean.measure for mean in EXECUTIVE_MEANS),
)
_TOTALS = {
    "employees": "count_if(is_complete)",
    "incomplete": "count_if(NOT is_complete)",
    "leavers": f"sum(IF({canonical('attrition')} = 'yes', 1, 0)) FILTER (WHERE is_complete)",
    **{
        mean.name: f"sum({mean.measure}) FILTER (WHERE is_complete)"
        for mean in EXECUTIVE_MEANS
    },
}


def months_with_changes(changes: DataFrame) -> list[date]:
    """Return the first day of each month in which a valid change takes effect."""
    return sorted(
        filter_valid_changes(changes)
        .selectExpr(f"collect_set({EFFECTIVE_MONTH})")
        .first()[0]
    )


def reported_records(
    extract: DataFrame, changes: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return each employee's full record as known at month end, for each ``month_start``.

    Records missing a required value are kept, with ``is_complete`` set to false. Validity spans
    are materialized once and then read per month, so each task processes a single month.
    """
    spans = materialized(
        _validity_spans(extract, changes, EMPLOYEE_COLUMNS, KNOWN_MONTH)
    )
    month_indices = spans.sparkSession.range(
        len(months), numPartitions=max(len(months), 1)
    )
    calendar = month_indices.selectExpr(f"{_month_array(months)}[id] AS month_start")
    # Broadcasting the calendar would put every month in every task, forcing a sort on write.
    monthly_records = spans.join(
        calendar.hint("shuffle_replicate_nl"), F.expr(_IN_SPAN)
    )
    return monthly_records.drop("since", "until")


def reported_summaries(records: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute monthly executive summaries from the output of ``reported_records``."""
    return _monthly_summaries(
        records.groupBy("month_start").agg(*named_columns(**_TOTALS)),
        months,
        "reported",
    )


def restated_summaries(
    extract: DataFrame, changes: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute monthly executive summaries that include late-arriving changes.

    Records are pre-aggregated by validity span, so only the totals are exploded by month.
    """
    spans = _validity_spans(extract, changes, _SUMMARY_COLUMNS, EFFECTIVE_MONTH)
    totals = spans.groupBy("since", "until").agg(*named_columns(**_TOTALS))
    return _monthly_summaries(_explode_months(totals, months), months, "restated")


def _validity_spans(
    extract: DataFrame, changes: DataFrame, columns: Sequence[str], since_expr: str
) -> DataFrame:
    """Return each employee's record versions, valid for the months in [``since``, ``until``).

    Records are packed and shuffled once by employee. Only skewed keys are first deduplicated,
    in parallel, to one record per month.
    """
    key = "employee_number"
    packing = RecordPacking(*(column for column in columns if column != key))
    select_exprs = (*columns, f"{IS_COMPLETE} AS is_complete")
    change_rows = filter_valid_changes(changes).selectExpr(
        *select_exprs, *CHANGE_ORDER, f"{since_expr} AS since"
    )
    extract_rows = extract.where(f"{key} IS NOT NULL").selectExpr(*select_exprs)

    # Sample by row position to also detect skew from exact duplicates. Materialize the result so
    # that every join sees the same keys.
    all_keys = change_rows.select(key).union(extract_rows.select(key))
    skewed_keys = find_skewed_keys(
        all_keys, key, sample_by="monotonically_increasing_id()"
    )
    broadcast_keys = F.broadcast(materialized(skewed_keys.selectExpr(f"_key AS {key}")))

    def filter_and_pack(df: DataFrame, *, is_skewed: bool) -> DataFrame:
        return packing.pack(
            df.join(broadcast_keys, key, "left_semi" if is_skewed else "left_anti")
        )

    records = (
        filter_and_pack(change_rows, is_skewed=False)
        .unionByName(
            filter_and_pack(extract_rows, is_skewed=False), allowMissingColumns=True
        )
        .unionByName(
            get_latest_rows(
                filter_and_pack(change_rows, is_skewed=True),
                [key, "since"],
                CHANGE_ORDER,
            )
        )
        .unionByName(
            build_initial_roster(filter_and_pack(extract_rows, is_skewed=True)),
            allowMissingColumns=True,
        )
    )
    newest_first = ", ".join(f"{column} DESC" for column in CHANGE_ORDER)
    version = struct(CHANGE_ORDER)
    window = f"OVER (PARTITION BY {key} ORDER BY since, {newest_first})"
    is_newest = f"""CASE
        WHEN since IS NULL THEN count(*) {window} = 1
        ELSE {version} = max({version}) {window} AND NOT since <=> lag(since) {window}
    END"""
    spans = (
        records.selectExpr("*", f"{is_newest} AS is_newest")
        .where("is_newest")
        .selectExpr("*", f"lead(since) {window} AS until")
    )
    return packing.unpack(spans).select(
        *columns, "is_complete", *CHANGE_ORDER, "since", "until"
    )


def _month_array(months: Sequence[date]) -> str:
    return (
        f"CAST(array({', '.join(repr(str(month)) for month in months)}) AS array<date>)"
    )


def _explode_months(spans: DataFrame, months: Sequence[date]) -> DataFrame:
    return (
        spans.selectExpr("*", f"explode({_month_array(months)}) AS month_start")
        .where(_IN_SPAN)
        .drop("since", "until")
    )


def _monthly_summaries(
    totals: DataFrame, months: Sequence[date], basis: str
) -> DataFrame:
    monthly_totals = totals.selectExpr("string(month_start) AS month", *_TOTALS)
    return (
        group_by_with_empty_groups(
            monthly_totals, "month", [str(month) for month in months]
        )
        .agg(*named_columns(**{name: f"sum({name})" for name in _TOTALS}))
        .selectExpr(
            "date(month) AS month_start",
            f"'{basis}' AS basis",
            "coalesce(employees, 0) AS total_employees",
            "leavers AS attrition_yes",
            f"{percent('leavers', 'employees')} AS attrition_rate_pct",
            *(mean.of(mean.name, "employees") for mean in EXECUTIVE_MEANS),
            "coalesce(incomplete, 0) AS incomplete_employees",
        )
    )
