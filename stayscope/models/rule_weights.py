"""Fit weights for the risk rules, for comparison with their manually assigned points."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal, explode_rows
from stayscope.functions.risk import SEGMENT_RULES, Rule
from stayscope.functions.text import HAS_OUTCOME
from stayscope.operators.grouping import count_leavers

MAX_STEPS = 200
TOLERANCE = 1e-9


def fit_rule_weights(
    fact: DataFrame, job: DataFrame, rules: Sequence[Rule] = SEGMENT_RULES
) -> DataFrame:
    """Fit a ridge logistic model of attrition and return odds ratios for the rules and intercept.

    Five binary rules split the fact rows into at most 32 groups, and the likelihood depends only on
    the group counts. A single aggregation therefore replaces one table scan per solver iteration.
    """
    flags = [f"rule_{i}" for i in range(len(rules))]
    flagged = (
        fact.where(HAS_OUTCOME)
        .join(job, "job_key")
        .selectExpr(
            "attrition",
            *(
                f"IF({rule.condition}, 1, 0) AS {flag}"
                for rule, flag in zip(rules, flags)
            ),
        )
    )
    counts = np.array(sorted(count_leavers(flagged, flags).collect()), dtype=float)
    counts = counts.reshape(-1, len(rules) + 2)
    design = np.column_stack([np.ones(len(counts)), counts[:, :-2]])
    odds_ratios = np.exp(
        _fit_ridge_logistic(design, trials=counts[:, -2], successes=counts[:, -1])
    )

    factors = [
        ("intercept", "NULL"),
        *((rule.column, literal(rule.points)) for rule in rules),
    ]
    rows_expr = explode_rows(
        {
            "factor": literal(name),
            "rule_points": points,
            "odds_ratio": literal(odds_ratio),
        }
        for (name, points), odds_ratio in zip(factors, odds_ratios)
    )
    return fact.sparkSession.sql(f"SELECT {rows_expr}")


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise the negative log-likelihood plus half the squared L2 norm, using Newton's method.

    Steps are damped to prevent overshooting: no group's log-odds change by more than 1 per step.
    """
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probs - successes) + weights
        hessian = (design.T * trials * probs * (1 - probs)) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / np.abs(design @ step).max(initial=1.0)
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
