"""Map CSV lines to the employee schema by header name and validate each line."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.csv_fields import invalid_columns, split_fields, cast_field
from stayscope.functions.expressions import is_in, literal, named_columns
from stayscope.operators.grouping import group_by_with_empty_groups
from stayscope.schema import EMPLOYEE_COLUMNS, EMPLOYEE_FIELDS, TEXT_COLUMNS
from stayscope.sources.csv_exports import Exports
from stayscope.sources.scratch import materialized

# Case-insensitive header names for the 35 columns, e.g. 'monthly_income' or 'MonthlyIncome'.
SNAKE_CASE_HEADERS = EMPLOYEE_COLUMNS
CAMEL_CASE_HEADERS = tuple(column.replace("_", "") for column in EMPLOYEE_COLUMNS)

# A file's name and layout take well under a kilobyte, so a group of this size can be broadcast.
FILES_PER_GROUP = 100_000

_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FIELD_CONTENTS = {
    field: f"get(fields, positions[{index}])"
    for index, field in enumerate(EMPLOYEE_FIELDS)
}


def file_layouts(
    headers: DataFrame, header_names: Sequence[str] = SNAKE_CASE_HEADERS
) -> DataFrame:
    """Return each file's field count (``width``), column ``positions`` and ``header_problem``."""
    expected = f"array({', '.join(literal(name.lower()) for name in header_names)})"
    header = (
        f"lower(regexp_replace(line_text, {literal(_LEADING_BYTE_ORDER_MARK)}, ''))"
    )

    def list_headers(count_condition: str) -> str:
        matching = f"filter({expected}, name -> size(filter(found, other -> other = name)) {count_condition})"
        return f"nullif(array_join({matching}, ','), '')"

    problems = f"'header lacks ' || {list_headers('= 0')}, 'header repeats ' || {list_headers('> 1')}"
    return headers.selectExpr("*", f"{split_fields(header)} AS found").selectExpr(
        "source_file",
        "xxhash64(line_text) AS header_hash",
        "size(found) AS width",
        f"transform({expected}, name -> CAST(array_position(found, name) - 1 AS int)) AS positions",
        f"""IF(found IS NULL, 'header has broken quoting', nullif(concat_ws('; ', {problems}), ''))
            AS header_problem""",
    )


def _with_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each line to its file's layout without shuffling the lines.

    Files are split into ranges whose layouts are small enough to broadcast. Each range's scan
    prunes the files outside it.
    """
    num_groups = -(-layouts.count() // FILES_PER_GROUP)
    split_points = []
    if num_groups > 1:
        partitioned_files = layouts.select("source_file").repartitionByRange(
            num_groups, "source_file"
        )
        first_files = (
            partitioned_files.groupBy(F.spark_partition_id())
            .agg(F.min("source_file"))
            .collect()
        )
        split_points = [
            literal(first_file) for _, first_file in sorted(first_files)[1:]
        ]

    def join_file_range(start: str | None, end: str | None) -> DataFrame:
        predicates = [
            start and f"source_file >= {start}",
            end and f"source_file < {end}",
        ]
        in_range = " AND ".join(filter(None, predicates)) or "true"
        range_layouts = F.broadcast(layouts.where(in_range))
        return lines.where(in_range).join(range_layouts, "source_file", "left")

    return reduce(
        DataFrame.union,
        (join_file_range(*bounds) for bounds in pairwise([None, *split_points, None])),
    )


def _split_lines(exports: Exports, header_names: Sequence[str]) -> DataFrame:
    """Split each non-empty line into ``fields`` and add its layout and any ``shape_problem``."""
    layouts = materialized(file_layouts(exports.headers, header_names))
    shape_problem = """CASE
        WHEN header_hash IS NULL THEN 'file has no header'
        WHEN header_problem IS NOT NULL THEN header_problem
        WHEN fields IS NULL THEN 'broken quoting'
        WHEN size(fields) != width THEN size(fields) || ' fields instead of ' || width
    END"""
    return (
        _with_layouts(exports.lines, layouts)
        .where("line_text != ''")
        .selectExpr("*", f"{split_fields('line_text')} AS fields")
        .selectExpr("*", f"{shape_problem} AS shape_problem")
    )


def parse_exports(
    exports: Exports, header_names: Sequence[str] = SNAKE_CASE_HEADERS
) -> DataFrame:
    """Parse each line into the 35 typed columns, with ``line_text`` and a ``reason`` if rejected.

    Lines flagged as ``equals_header`` always have a rejection reason.
    """
    reason = "coalesce(shape_problem, 'bad value in ' || nullif(array_join(misfits, ','), ''))"
    return (
        _split_lines(exports, header_names)
        .selectExpr(
            "source_file",
            *(
                f"{cast_field(field, raw_value)} AS {field.name}"
                for field, raw_value in _FIELD_CONTENTS.items()
            ),
            "line_text",
            "xxhash64(line_text) <=> header_hash AS equals_header",
            "shape_problem",
            f"{invalid_columns(_FIELD_CONTENTS)} AS misfits",
        )
        .selectExpr("* EXCEPT (shape_problem, misfits)", f"{reason} AS reason")
        .selectExpr(
            "* EXCEPT (line_text)", "IF(reason IS NULL, NULL, line_text) AS line_text"
        )
    )


def check_types_and_lengths(
    exports: Exports, table: str, header_names: Sequence[str] = SNAKE_CASE_HEADERS
) -> DataFrame:
    """Count invalid integers and over-length strings per column, in well-formed lines only."""
    violation_counts = (
        _split_lines(exports, header_names)
        .selectExpr(
            f"IF(shape_problem IS NULL, {invalid_columns(_FIELD_CONTENTS)}, NULL) AS misfits"
        )
        .groupBy("misfits")
        .count()
        .selectExpr("explode_outer(misfits) AS column_name", "count")
        .where("column_name IS NOT NULL")
    )
    return (
        group_by_with_empty_groups(violation_counts, "column_name", EMPLOYEE_COLUMNS)
        .agg(*named_columns(violations="coalesce(sum(count), 0)"))
        .selectExpr(
            f"{literal(table)} AS table_name",
            f"IF({is_in('column_name', TEXT_COLUMNS)}, 'length', 'integer') AS check_name",
            "column_name",
            "violations",
        )
    )
