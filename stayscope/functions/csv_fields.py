"""SQL expressions for strict CSV parsing and type casting.

Spark's CSV reader is permissive: it accepts stray quotes, drops blank lines and applies one column
order to all files. The import has to account for every line, so lines are read as text and parsed
with these expressions instead.
"""

from collections.abc import Mapping

from stayscope.functions.expressions import literal
from stayscope.schema import Field

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_PLAIN_CONTENT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_PLAIN_CONTENT})'
_VALID_LINE = f"{_FIELD}(?:,{_FIELD})*+"
_CONTENT_BEFORE_COMMA = f'"?((?<="){_QUOTED_CONTENT}|{_PLAIN_CONTENT})"?,'
_INTEGER = " *[+-]?[0-9]+ *"

# Numbers with up to this many digits cannot overflow the type.
_SAFE_DIGITS = {"int": 9, "bigint": 18}


def split_fields(line: str) -> str:
    """Split a line into fields and strip enclosing quotes; null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_anchor_pattern(_VALID_LINE)}
        THEN regexp_extract_all(concat({line}, ','), {literal(_CONTENT_BEFORE_COMMA)})
    END"""


def cast_field(field: Field, raw_expr: str) -> str:
    """Cast an element of ``split_fields`` to the field's type; null if empty or the cast fails."""
    if field.is_text:
        return f"""IF({raw_expr} = '', NULL, replace({raw_expr}, '""', '"'))"""
    return f"IF({raw_expr} = '', NULL, try_cast({raw_expr} AS {field.sql_type}))"


def invalid_columns(raw_exprs: Mapping[Field, str]) -> str:
    """Build an array of the column names whose values are too long or are invalid integers.

    Nearly all lines contain only short, unsigned integers, so a single regex match serves as a fast
    path. Only the remaining lines are validated field by field.
    """
    integer_exprs = {
        field: expr for field, expr in raw_exprs.items() if not field.is_text
    }
    fast_pattern = ",".join(
        f"[0-9]{{0,{_SAFE_DIGITS[field.sql_type]}}}+" for field in integer_exprs
    )
    slow_path_conditions = [
        f"NOT concat_ws(',', {', '.join(integer_exprs.values())}) RLIKE {_anchor_pattern(fast_pattern)}",
        *(
            _is_invalid(field, expr)
            for field, expr in raw_exprs.items()
            if field.is_text
        ),
    ]
    name_exprs = (
        f"IF({_is_invalid(field, expr)}, {literal(field.name)}, NULL)"
        for field, expr in raw_exprs.items()
    )
    return f"IF({' OR '.join(slow_path_conditions)}, array_compact(array({', '.join(name_exprs)})), array())"


def _is_invalid(field: Field, raw_expr: str) -> str:
    value = cast_field(field, raw_expr)
    if field.is_text:
        return f"length(rtrim({value})) > {field.max_length}"
    return f"{raw_expr} != '' AND (NOT {raw_expr} RLIKE {_anchor_pattern(_INTEGER)} OR {value} IS NULL)"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A{pattern}\z")
