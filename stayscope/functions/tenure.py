"""Tenure bands."""

# Each band's label and inclusive upper bound in whole years. The open-ended band starts at 11.
TENURE_BANDS = (("<1 year", 0), ("1-2 years", 2), ("3-5 years", 5), ("6-10 years", 10))
OPEN_TENURE_BAND = "10+ years"

IS_NEW_HIRE = "years_at_company < 2"


def tenure_band(years: str = "years_at_company") -> str:
    """Map a tenure in whole years to its band; negative values fall into the first band."""
    when_clauses = " ".join(
        f"WHEN {years} <= {max_years} THEN '{label}'"
        for label, max_years in TENURE_BANDS
    )
    return f"CASE {when_clauses} ELSE '{OPEN_TENURE_BAND}' END"
