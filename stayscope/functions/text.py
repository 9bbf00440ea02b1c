"""SQL expressions for normalizing and comparing the text columns of employee records.

Only ASCII spaces are trimmed: tabs, non-breaking spaces and accents are preserved.
Non-text columns pass through unchanged, so a rule can be applied to every column of a record.
"""

from stayscope.schema import TEXT_COLUMNS

# A blank education field means "none" and becomes null; other blank labels are kept as ''.
BLANK_AS_NULL_COLUMNS = ("education_field",)


def cleaned(column: str) -> str:
    """Trim a value for storage in the warehouse, preserving its case."""
    if column in BLANK_AS_NULL_COLUMNS:
        return f"nullif(trim({column}), '')"
    return f"trim({column})" if column in TEXT_COLUMNS else column


def folded(column: str) -> str:
    """Normalize a stored label for comparison: lowercase it and trim trailing spaces."""
    return f"lower(rtrim({column}))" if column in TEXT_COLUMNS else column


def canonical(column: str) -> str:
    """Normalize a raw label for comparison: clean it, then lowercase it."""
    return f"lower({cleaned(column)})" if column in TEXT_COLUMNS else column


def display_label(column: str) -> str:
    """Build an aggregate that deterministically picks one spelling from equivalent labels."""
    return f"min(rtrim({column}))"


def is_yes(column: str) -> str:
    return f"{folded(column)} = 'yes'"


def is_no(column: str) -> str:
    return f"{folded(column)} = 'no'"


# Other labels, such as 'On notice', match none of these predicates and only count in headcounts.
HAS_LEFT = is_yes("attrition")
IS_CURRENT = is_no("attrition")
HAS_OUTCOME = f"{folded('attrition')} IN ('yes', 'no')"
