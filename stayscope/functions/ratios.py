"""Rates and means computed with decimal division and rounded once, half away from zero.

Floating-point division and Spark's decimal ``avg`` both round intermediate values, which shifts
some results by 0.01. Dividing the integer totals as decimals retains enough precision for any
realistic row count.
"""


def safe_divide(numerator: str, denominator: str, precision: int = 12) -> str:
    """Divide and round to two decimal places; null if ``denominator`` is 0."""
    unrounded = f"try_divide(CAST({numerator} AS DECIMAL(19, 0)), CAST({denominator} AS DECIMAL(19, 0)))"
    return f"CAST({unrounded} AS DECIMAL({precision}, 2))"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``; null if ``denominator`` is 0."""
    return safe_divide(f"100L * ({numerator})", denominator, precision=5)


ATTRITION_RATE = f"{percent('attrition_yes', 'employees')} AS attrition_rate_pct"


def wilson_interval(successes: str, trials: str, z: float = 1.96) -> tuple[str, str]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion.

    The lower bound is exactly 0 with no successes; the upper bound is exactly 1 with no failures.
    """
    z_squared = f"{z * z!r}D"
    centre = f"({successes} + {z_squared} / 2)"
    margin = (
        f"{z!r}D * sqrt({successes} * (1 - {successes} / {trials}) + {z_squared} / 4)"
    )
    denominator = f"({trials} + {z_squared})"
    return (
        f"IF({successes} = 0, 0D, ({centre} - {margin}) / {denominator})",
        f"IF({successes} = {trials}, 1D, ({centre} + {margin}) / {denominator})",
    )
