"""Explainable risk segments with thresholds learned by a decision tree instead of set by hand."""

import math
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal, explode_rows
from stayscope.functions.risk import SEGMENT_RULES
from stayscope.functions.text import HAS_LEFT, HAS_OUTCOME, is_yes
from stayscope.operators.reports import MIN_GROUP_SIZE
from stayscope.sources.scratch import materialized

FACTORS = tuple(rule.column for rule in SEGMENT_RULES)

# Enough bins to make every rating and every year of tenure a split candidate.
MAX_BINS = 512

# A segment maps 'factor_min' and 'factor_max' to inclusive bounds; a missing key means unbounded.
Segment = dict[str, int]


def learn_segments(
    fact: DataFrame, job: DataFrame, depth: int = 4, min_employees: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Learn up to ``2 ** depth`` segments over the five risk factors that best separate leavers.

    The tree is trained on one weighted row per combination of factor values and outcome. This
    gives the same splits as training on the full fact table, but scans it only once.
    """
    counts = materialized(
        fact.where(HAS_OUTCOME)
        .join(job, "job_key")
        .selectExpr(
            "* EXCEPT (over_time)", f"IF({is_yes('over_time')}, 1, 0) AS over_time"
        )
        .selectExpr(*FACTORS, f"IF({HAS_LEFT}, 1, 0) AS has_left")
        .groupBy(*FACTORS, "has_left")
        .count()
    )
    num_facts = counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    segments = (
        [{}]
        if num_facts < 2 * min_employees
        else _fit_tree_segments(counts, depth, min_employees, num_facts)
    )

    def build_segment_exprs(segment_id: int, segment: Segment) -> dict[str, str]:
        bounds = (
            f"{factor}_{suffix}" for factor in FACTORS for suffix in ("min", "max")
        )
        predicate = _segment_predicate(segment)
        return {
            "segment_id": literal(segment_id),
            **{bound: f"CAST({segment.get(bound, 'NULL')} AS int)" for bound in bounds},
            "employees": f"coalesce(sum(IF({predicate}, count, 0)), 0)",
            "attrition_yes": f"coalesce(sum(IF({predicate}, count * has_left, 0)), 0)",
        }

    return counts.selectExpr(
        explode_rows(
            build_segment_exprs(*entry) for entry in enumerate(segments, start=1)
        )
    )


def _fit_tree_segments(
    counts: DataFrame, depth: int, min_employees: int, num_facts: int
) -> list[Segment]:
    # Use a regression tree: a classifier merges leaves that predict the same class, and stayers
    # are the majority class in nearly every segment.
    estimator = DecisionTreeRegressor(
        labelCol="has_left",
        weightCol="count",
        maxDepth=depth,
        maxBins=MAX_BINS,
        minWeightFractionPerNode=(min_employees - 0.5) / num_facts,
        seed=0,
    )
    features = VectorAssembler(inputCols=list(FACTORS), outputCol="features").transform(
        counts
    )
    return list(_leaf_segments(estimator.fit(features)._call_java("rootNode"), {}))


def _leaf_segments(node: JavaObject, segment: Segment) -> Iterator[Segment]:
    if node.numDescendants() == 0:
        yield segment
        return
    split = node.split()
    factor = FACTORS[split.featureIndex()]
    left_max = math.floor(split.threshold())
    yield from _leaf_segments(node.leftChild(), segment | {f"{factor}_max": left_max})
    yield from _leaf_segments(
        node.rightChild(), segment | {f"{factor}_min": left_max + 1}
    )


def _segment_predicate(segment: Segment) -> str:
    conditions = ["true"]
    for bound, value in segment.items():
        factor, suffix = bound.rsplit("_", 1)
        conditions.append(f"{factor} {'>=' if suffix == 'min' else '<='} {value}")
    return " AND ".join(conditions)
