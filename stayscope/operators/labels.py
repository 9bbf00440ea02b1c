"""Label normalization for grouping by inconsistently spelled values.

Rows are grouped by the normalized label, which keeps the aggregation a plain hash aggregation.
Display labels are then joined to the much smaller aggregated result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.expressions import map_columns, named_columns, explode_rows
from stayscope.functions.text import folded
from stayscope.schema import JOB_ATTRIBUTES


def normalize_job_labels(job: DataFrame) -> DataFrame:
    """Return the job dimension with every label normalized for matching."""
    return job.selectExpr("job_key", *map_columns(folded, JOB_ATTRIBUTES))


def restore_display_labels(
    df: DataFrame, columns: Sequence[str], *source_dfs: DataFrame
) -> DataFrame:
    """Replace each normalized label with its lowest-sorting spelling in the first matching source."""
    candidate_dfs = (
        source_df.selectExpr(
            f"{priority} AS preference",
            explode_rows(
                {
                    "label": _prefix_with_column(column, folded(column)),
                    "spelling": f"rtrim({column})",
                }
                for column in columns
            ),
        )
        for priority, source_df in enumerate(source_dfs)
    )
    # All columns share one lookup table, so it is computed (and broadcast, if small) only once.
    display_labels_df = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("label")
        .agg(*named_columns(shown="min(struct(preference, spelling)).spelling"))
    )
    for column in columns:
        df = df.join(
            display_labels_df,
            F.expr(f"label = {_prefix_with_column(column, column)}"),
            "left",
        ).selectExpr(
            *(f"shown AS {name}" if name == column else name for name in df.columns)
        )
    return df


def _prefix_with_column(column: str, value_expr: str) -> str:
    return f"concat('{column}=', {value_expr})"
