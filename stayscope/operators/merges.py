"""Diff a new extract against the existing warehouse and upsert it, preserving surrogate keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from stayscope import schema
from stayscope.functions.expressions import map_columns, named_columns, struct
from stayscope.functions.ratios import percent
from stayscope.functions.text import canonical, cleaned
from stayscope.operators.dimensions import (
    DENORMALIZED_COLUMNS,
    deduplicate_jobs,
    with_job_keys,
)
from stayscope.operators.grouping import get_latest_rows
from stayscope.operators.joins import lookup_joins
from stayscope.operators.labels import restore_display_labels
from stayscope.operators.numbering import add_row_number_by_hash
from stayscope.operators.screening import get_valid_rows
from stayscope.schema import EMPLOYEE_ATTRIBUTES, JOB_ATTRIBUTES, JOB_LABELS, StarSchema
from stayscope.sources.scratch import materialized

_RECORD_COLUMN_GROUPS = {
    "employee": EMPLOYEE_ATTRIBUTES,
    "job": JOB_ATTRIBUTES,
    "fact": schema.FACT_VALUES,
}


def merge_employees(
    employee: DataFrame, valid_df: DataFrame, *users: DataFrame
) -> DataFrame:
    """Upsert valid rows into the employee dimension, tagging each row with its ``merge_action``.

    Existing employees keep their surrogate keys, so existing facts stay valid. New keys start above
    the maximum in the dimension and the tables that reference it (``users``), so an orphaned foreign
    key never matches a new employee.
    """
    attributes = struct(EMPLOYEE_ATTRIBUTES)
    cleaned_attributes = struct(map_columns(cleaned, EMPLOYEE_ATTRIBUTES))
    incoming_df = valid_df.selectExpr(
        "employee_number", f"{cleaned_attributes} AS offered"
    )
    employee_numbers_df = valid_df.select("employee_number")
    new_employees_df = materialized(
        employee_numbers_df.join(employee, "employee_number", "left_anti")
    )
    new_keys_df = _assign_next_keys(
        new_employees_df, ["employee_number"], "employee_key", employee, *users
    )
    action_expr = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN offered != stored THEN 'updated'
        ELSE 'unchanged'
    END"""
    return (
        employee.selectExpr(
            "employee_key", "employee_number", f"{attributes} AS stored"
        )
        .unionByName(new_keys_df, allowMissingColumns=True)
        .join(incoming_df, "employee_number", "left")
        .selectExpr("*", "coalesce(offered, stored) AS merged")
        .selectExpr(
            "employee_key",
            "employee_number",
            "merged.*",
            f"{action_expr} AS merge_action",
        )
    )


def unseen_jobs(job: DataFrame, spelled: DataFrame, *users: DataFrame) -> DataFrame:
    """Return the rows to append to the job dimension so that every job in ``spelled`` has a key.

    ``spelled`` is the output of ``count_job_variants``. Labels already in the dimension keep their
    existing spelling. New keys start above the maximum in the dimension and the tables that
    reference it (``users``).
    """
    new_jobs_df = (
        with_job_keys(deduplicate_jobs(spelled), job)
        .where("job_key IS NULL")
        .drop("job_key")
    )
    keyed_df = _assign_next_keys(new_jobs_df, JOB_ATTRIBUTES, "job_key", job, *users)
    return restore_display_labels(keyed_df, JOB_LABELS, job, spelled).selectExpr(
        *schema.DIM_JOB_COLUMNS, "employees"
    )


def build_incoming_facts(
    fact: DataFrame, job: DataFrame, employee: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Build a fact for each valid row, with keys from the merged dimensions and a ``merge_action``.

    If the employee already has facts, the row reuses the latest one's ID and is marked 'replaced'.
    Otherwise it gets a new ID and is marked 'inserted'.
    """
    latest_ids_df = fact.groupBy("employee_key").agg(
        *named_columns(snapshot_id="max(snapshot_id)")
    )
    keys_df = employee.select("employee_number", "employee_key").join(
        latest_ids_df, "employee_key", "left"
    )
    records_df = with_job_keys(
        valid_df.selectExpr(*map_columns(cleaned, valid_df.columns)), job
    )
    incoming_df = materialized(
        records_df.join(keys_df, "employee_number").select(*schema.FACT_COLUMNS)
    )
    new_facts_df = incoming_df.where("snapshot_id IS NULL").drop("snapshot_id")
    inserted_df = _assign_next_keys(new_facts_df, ["employee_key"], "snapshot_id", fact)
    replaced_df = incoming_df.where("snapshot_id IS NOT NULL").selectExpr(
        "*", "'replaced' AS merge_action"
    )
    return replaced_df.unionByName(
        inserted_df.selectExpr("*", "'inserted' AS merge_action")
    )


def build_merge_result(star: StarSchema, actions_df: DataFrame) -> DataFrame:
    """Return every merged fact with its previous ID, dimension columns and merge action.

    A merge affects at most one fact per employee, so actions are joined on the employee key and
    share one fact shuffle with the dimension join. An employee with a null key had no fact to
    replace.
    """
    keyed_actions_df = actions_df.join(
        star.fact.select("snapshot_id", "employee_key"), "snapshot_id"
    )
    affected_df = keyed_actions_df.selectExpr(
        "employee_key", "snapshot_id AS touched_id", "merge_action"
    )
    null_key_snapshot_id = (
        keyed_actions_df.where("employee_key IS NULL")
        .selectExpr("max(snapshot_id)")
        .scalar()
    )
    action_expr = """CASE snapshot_id
        WHEN touched_id THEN merge_action
        WHEN keyless_id THEN 'inserted'
        ELSE 'kept'
    END"""
    return (
        lookup_joins(
            star.fact,
            [star.employee, affected_df],
            ["employee_key"],
            "left",
            "snapshot_id",
        )
        .join(star.job, "job_key", "left")
        .withColumn("keyless_id", null_key_snapshot_id)
        .selectExpr(
            f"IF({action_expr} = 'inserted', NULL, snapshot_id) AS old_snapshot_id",
            *DENORMALIZED_COLUMNS,
            f"{action_expr} AS merge_action",
        )
    )


def _assign_next_keys(
    new: DataFrame, natural_keys: Sequence[str], key: str, *old: DataFrame
) -> DataFrame:
    existing_keys_df = reduce(DataFrame.union, (table.select(key) for table in old))
    max_key = existing_keys_df.selectExpr(f"coalesce(max({key}), 0)").scalar()
    return (
        add_row_number_by_hash(new, "new_row", natural_keys)
        .withColumn("last_key", max_key)
        .selectExpr(*new.columns, f"last_key + new_row AS {key}")
    )


def diff_extract(star: StarSchema, extract_df: DataFrame) -> DataFrame:
    """Report whether a rebuild from ``extract_df`` would add, remove or change each employee.

    Flags show which column groups changed. The comparison uses each employee's latest fact and
    checks actual values rather than hashes.
    """

    def pack_column_groups(df: DataFrame, side: str) -> DataFrame:
        struct_exprs = (
            f"{struct(map_columns(canonical, columns))} AS {side}_{group}"
            for group, columns in _RECORD_COLUMN_GROUPS.items()
        )
        return df.selectExpr("employee_number", *struct_exprs)

    matched_facts_df = star.fact.join(star.job, "job_key", "left_semi")
    latest_df = get_latest_rows(matched_facts_df, ["employee_key"], ["snapshot_id"])
    existing_df = latest_df.join(star.employee, "employee_key").join(
        star.job, "job_key"
    )
    change_flags = [f"{group}_changed" for group in _RECORD_COLUMN_GROUPS]
    status_expr = f"""CASE
        WHEN old_fact IS NULL THEN 'added'
        WHEN new_fact IS NULL THEN 'removed'
        WHEN {" OR ".join(change_flags)} THEN 'changed'
        ELSE 'same'
    END"""
    return (
        pack_column_groups(existing_df, "old")
        .join(
            pack_column_groups(get_valid_rows(extract_df), "new"),
            "employee_number",
            "full",
        )
        .selectExpr(
            "*",
            *(
                f"old_{group} != new_{group} AS {group}_changed"
                for group in _RECORD_COLUMN_GROUPS
            ),
        )
        .selectExpr("employee_number", f"{status_expr} AS status", *change_flags)
    )


def attrition_year_over_year(
    fact: DataFrame, job: DataFrame, extract_df: DataFrame
) -> DataFrame:
    """Compare each department's attrition in the warehouse ("old") and a newer extract ("new")."""
    count_exprs = named_columns(
        employees="count(*)", leavers=f"count_if({canonical('attrition')} = 'yes')"
    )
    old_df = fact.groupBy("job_key").agg(*count_exprs).join(job, "job_key")
    new_df = (
        get_valid_rows(extract_df, ["department", "attrition"])
        .groupBy("department")
        .agg(*count_exprs)
    )
    columns = (f"{canonical('department')} AS department", "employees", "leavers")

    def sum_for_side(column: str, side: str) -> str:
        return f"sum(IF(side = '{side}', {column}, 0))"

    return (
        old_df.selectExpr("'old' AS side", *columns)
        .union(new_df.selectExpr("'new' AS side", *columns))
        .groupBy("department")
        .agg(
            *named_columns(
                old_employees=sum_for_side("employees", "old"),
                new_employees=sum_for_side("employees", "new"),
                old_rate_pct=percent(
                    sum_for_side("leavers", "old"), sum_for_side("employees", "old")
                ),
                new_rate_pct=percent(
                    sum_for_side("leavers", "new"), sum_for_side("employees", "new")
                ),
            )
        )
        .selectExpr(
            "*", "CAST(new_rate_pct - old_rate_pct AS DECIMAL(5, 2)) AS change_points"
        )
    )
