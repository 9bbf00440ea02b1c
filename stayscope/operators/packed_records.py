"""Compact serialization that halves the size of employee records in a shuffle or sort.

Spark uses at least eight bytes per column in a row, while records mostly hold single-digit numbers
and short labels. Values are therefore packed into one delimited string. The rare record whose
labels would not round-trip through that string falls back to an array.
"""

from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal
from stayscope.schema import EMPLOYEE_FIELDS

_DELIMITER = literal("\x1f")
_NULL_MARK = literal("\x1e")


class RecordPacking:
    """Packs and unpacks the given employee ``columns``. All other columns pass through."""

    def __init__(self, *columns: str):
        fields = (field for field in EMPLOYEE_FIELDS if field.name in columns)
        # Adjacent text fields form long repeated sequences, which compress well.
        self._fields = sorted(fields, key=lambda field: field.is_text)

    def pack(self, df: DataFrame) -> DataFrame:
        field_names = [field.name for field in self._fields]
        values_array = f"array({', '.join(f'string({name})' for name in field_names)})"
        text_columns = ", ".join(field.name for field in self._fields if field.is_text)
        combined_text = f"concat_ws(' ', array({text_columns}))"
        has_reserved_chars = f"contains({combined_text}, {_DELIMITER}) OR contains({combined_text}, {_NULL_MARK})"
        delimited_values = f"array_join({values_array}, {_DELIMITER}, {_NULL_MARK})"
        return (
            df.selectExpr(
                "*",
                f"is_valid_utf8({combined_text}) AND NOT ({has_reserved_chars}) AS _is_plain",
            )
            .selectExpr(
                "*",
                f"IF(_is_plain, {delimited_values}, NULL) AS _joined",
                f"IF(_is_plain, NULL, {values_array}) AS _listed",
            )
            .drop("_is_plain", *field_names)
        )

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        def decode_value(index: int) -> str:
            element = f"_values[{index}]"
            return f"IF(_listed IS NULL AND {element} = {_NULL_MARK}, NULL, {element})"

        field_exprs = (
            f"CAST({decode_value(index)} AS {field.sql_type}) AS {field.name}"
            for index, field in enumerate(self._fields)
        )
        return (
            packed_df.selectExpr(
                "*", f"coalesce(_listed, split(_joined, {_DELIMITER})) AS _values"
            )
            .selectExpr("*", *field_exprs)
            .drop("_joined", "_listed", "_values")
        )
