"""Explainable, rule-based risk scoring: each matching risk factor adds points to the score."""

from collections.abc import Sequence
from dataclasses import dataclass

from stayscope.functions.expressions import names_where
from stayscope.functions.tenure import IS_NEW_HIRE
from stayscope.functions.text import is_yes


@dataclass(frozen=True)
class Rule:
    """A scoring rule that adds ``points`` when the SQL ``condition`` on ``column`` is true."""

    column: str
    condition: str
    points: int


def low_rating(column: str, points: int) -> Rule:
    """Build a rule matching ratings of 1 or 2. A 0 is invalid, not low, so it adds no points."""
    return Rule(column, f"{column} IN (1, 2)", points)


# The five risk factors and their points.
OVERTIME = Rule("over_time", is_yes("over_time"), 30)
LOW_JOB_SATISFACTION = low_rating("job_satisfaction", 20)
POOR_WORK_LIFE_BALANCE = low_rating("work_life_balance", 20)
POOR_ENVIRONMENT = low_rating("environment_satisfaction", 10)
NEW_HIRE = Rule("years_at_company", IS_NEW_HIRE, 10)

# Segments use all five risk factors; action lists exclude environment satisfaction.
SEGMENT_RULES = (
    OVERTIME,
    LOW_JOB_SATISFACTION,
    POOR_WORK_LIFE_BALANCE,
    POOR_ENVIRONMENT,
    NEW_HIRE,
)
ACTION_RULES = (OVERTIME, LOW_JOB_SATISFACTION, POOR_WORK_LIFE_BALANCE, NEW_HIRE)

# Risk factors that an employer can address.
REMEDIABLE_RULES = (
    OVERTIME,
    LOW_JOB_SATISFACTION,
    POOR_WORK_LIFE_BALANCE,
    POOR_ENVIRONMENT,
)

# Minimum scores (inclusive) for the High and Medium buckets.
HIGH_RISK_THRESHOLD = 60
MEDIUM_RISK_THRESHOLD = 30


def risk_score(rules: Sequence[Rule] = SEGMENT_RULES) -> str:
    """Sum the points of the rules that a cleaned record matches; null values add no points."""
    return (
        "("
        + " + ".join(f"IF({rule.condition}, {rule.points}, 0)" for rule in rules)
        + ")"
    )


def risk_reasons(rules: Sequence[Rule]) -> str:
    """List the columns that contributed to the score, comma-separated in ``rules`` order."""
    return names_where({rule.column: rule.condition for rule in rules})


def risk_bucket(
    score: str = "risk_score",
    high: int = HIGH_RISK_THRESHOLD,
    medium: int = MEDIUM_RISK_THRESHOLD,
) -> str:
    """Classify a risk score as 'High', 'Medium' or 'Low'."""
    return f"IF({score} >= {high}, 'High', IF({score} >= {medium}, 'Medium', 'Low'))"
