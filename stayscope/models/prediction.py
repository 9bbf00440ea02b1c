"""Predict attrition probability and explain each prediction.

The model is a logistic regression with one mean-centred feature per attribute. An attribute's
contribution to a score is therefore its feature times its weight, and missing, implausible or
unseen values are imputed as average. Gender, marital status and age are deliberately excluded:
a score used in decisions about people must not depend on protected attributes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import map_columns, literal, explode_rows, struct
from stayscope.functions.risk import risk_score
from stayscope.functions.tenure import IS_NEW_HIRE
from stayscope.functions.text import (
    HAS_LEFT,
    HAS_OUTCOME,
    IS_CURRENT,
    canonical,
    cleaned,
)
from stayscope.operators.audits import PLAUSIBLE_RANGES, PlausibleRange
from stayscope.operators.dimensions import denormalize
from stayscope.operators.grouping import (
    COUNT_TOTALS,
    roll_up_counts,
    count_leavers,
    filter_unique_keys,
)
from stayscope.operators.joins import lookup_join
from stayscope.schema import JOB_LABELS, RATINGS, StarSchema
from stayscope.sources.scratch import materialized
from stayscope.sources.writing import write_parquet


def _null_if_implausible(column: str) -> str:
    """Return SQL that nulls values outside the column's audit range, or negatives if it has none."""
    ranges = {expected.column: expected for expected in PLAUSIBLE_RANGES}
    return f"IF({ranges.get(column, PlausibleRange(column, 0)).holds}, {column}, NULL)"


# Log-transform columns with no upper bound to limit the influence of outliers.
_UNBOUNDED_COLUMNS = (
    "distance_from_home",
    "num_companies_worked",
    "total_working_years",
    "years_since_last_promotion",
)
NUMERIC_INPUTS = {
    **{
        column: _null_if_implausible(column)
        for column in (*RATINGS, "job_level", "stock_option_level")
    },
    **{
        column: f"log1p({_null_if_implausible(column)})"
        for column in _UNBOUNDED_COLUMNS
    },
    "years_at_company": f"CAST({IS_NEW_HIRE} AS int)",
}
LOG_INCOME = f"ln({_null_if_implausible('monthly_income')})"
JOB_LEVELS = range(1, 6)
ATTRIBUTES = (*NUMERIC_INPUTS, "monthly_income", *JOB_LABELS)

# Target encoding shrinks each label's effect towards zero with a prior of this many average employees.
LABEL_SMOOTHING = 100

# Ridge penalty as an equivalent number of fact rows, so its influence falls as the data grows.
REGULARIZATION_STRENGTH = 20


@dataclass(frozen=True)
class AttritionModel:
    """The fitted ``pipeline`` and a lookup table of the ``effect`` of each ``label`` seen in training."""

    pipeline: PipelineModel
    label_effects: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AttritionModel":
        effects = spark.read.schema("label string, effect double").parquet(
            f"{folder}/labels"
        )
        return cls(PipelineModel.load(f"{folder}/pipeline"), effects)

    def save(self, folder: str) -> None:
        write_parquet(self.label_effects, f"{folder}/labels")
        self.pipeline.save(f"{folder}/pipeline")

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(_with_label_features(df, self.label_effects))


def training_rows(star: StarSchema) -> DataFrame:
    """Return the attributes and outcome of each complete fact row whose attrition is Yes or No."""
    df = denormalize(star).selectExpr(*map_columns(cleaned, (*ATTRIBUTES, "attrition")))
    return df.where(HAS_OUTCOME)


def train(df: DataFrame) -> AttritionModel:
    """Fit the model, including preprocessing, on the output of ``training_rows``."""
    means_expr = struct(f"round(avg({sql}), 6)" for sql in NUMERIC_INPUTS.values())
    pay_by_level_expr = struct(
        f"round(avg({LOG_INCOME}) FILTER (WHERE job_level = {level}), 6)"
        for level in JOB_LEVELS
    )
    summary = df.selectExpr(
        "count(*)", f"count_if({HAS_LEFT})", means_expr, pay_by_level_expr
    )
    num_rows, num_leavers, means, pay_by_level = summary.first()
    features = {
        **{
            name: _centred(sql, mean)
            for (name, sql), mean in zip(NUMERIC_INPUTS.items(), means)
        },
        "monthly_income": _pay_feature(pay_by_level),
    }
    select_list = ", ".join(
        f"{sql} AS {_feature_name(name)}" for name, sql in features.items()
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    effects = materialized(_label_effects(df, num_rows, num_leavers))
    preprocessed = preprocessor.transform(_with_label_features(df, effects))

    # Add one average pseudo-observation per class so the fit is defined for single-class data.
    columns = [_feature_name(name) for name in ATTRIBUTES]
    prior = df.sparkSession.range(2, numPartitions=1).selectExpr(
        *["0D"] * len(columns), "id"
    )
    examples = preprocessed.selectExpr(*columns, f"IF({HAS_LEFT}, 1, 0) AS label")
    estimator = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="features"),
            LogisticRegression(
                family="binomial", regParam=REGULARIZATION_STRENGTH / (num_rows + 2)
            ),
        ]
    )
    fitted = estimator.fit(examples.union(prior))
    return AttritionModel(PipelineModel([preprocessor, *fitted.stages]), effects)


def _feature_name(attribute: str) -> str:
    return f"{attribute}_feature"


def _centred(expression: str, mean: float | None) -> str:
    return "0D" if mean is None else f"coalesce({expression} - {literal(mean)}, 0)"


def _pay_feature(pay_by_level: Sequence[float | None]) -> str:
    """Return SQL for log income centred on the mean for the job level.

    Raw pay is nearly collinear with job level. The two would get large opposite weights, and
    seniority would be reported as a reason to leave although senior employees leave least.
    """
    cases = (
        f"WHEN {level} THEN {_centred(LOG_INCOME, level_mean)}"
        for level, level_mean in zip(JOB_LEVELS, pay_by_level)
    )
    return f"CASE job_level {' '.join(cases)} ELSE 0D END"


def _tagged_label(column: str) -> str:
    return f"concat('{column}=', {canonical(column)})"


def _label_effects(df: DataFrame, num_rows: int, num_leavers: int) -> DataFrame:
    """Target-encode each label as its smoothed attrition log-odds minus the overall log-odds."""
    base_rate = (num_leavers + 1) / (num_rows + 2)
    by_label = count_leavers(df, JOB_LABELS).selectExpr(
        explode_rows({"label": _tagged_label(name)} for name in JOB_LABELS),
        *COUNT_TOTALS,
    )
    leavers_expr = f"attrition_yes + {literal(LABEL_SMOOTHING * base_rate)}"
    stayers_expr = (
        f"employees - attrition_yes + {literal(LABEL_SMOOTHING * (1 - base_rate))}"
    )
    effect_expr = f"ln(({leavers_expr}) / ({stayers_expr})) - {literal(math.log(base_rate / (1 - base_rate)))}"
    labels = roll_up_counts(by_label, ["label"]).where("label IS NOT NULL")
    return labels.selectExpr("label", f"round({effect_expr}, 6) AS effect")


def _with_label_features(df: DataFrame, effects: DataFrame) -> DataFrame:
    joined = df
    for name in JOB_LABELS:
        label_expr = f"{_tagged_label(name)} AS label"
        joined = lookup_join(
            joined.selectExpr("*", label_expr),
            effects,
            ["label"],
            "left",
            sampled=df.selectExpr(label_expr),
        ).selectExpr(*joined.columns, f"coalesce(effect, 0) AS {_feature_name(name)}")
    return joined


def _score(model: AttritionModel, extract: DataFrame) -> DataFrame:
    columns = ("employee_number", *ATTRIBUTES, "attrition")
    employees = filter_unique_keys(extract.selectExpr(*map_columns(cleaned, columns)))
    return (
        model.transform(employees)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr("*", "round(chances[1], 4) AS leave_probability")
    )


def predict(model: AttritionModel, extract: DataFrame) -> DataFrame:
    """Predict ``leave_probability`` for each employee who appears exactly once in the extract.

    The output also includes the rule score and the actual attrition label for ``evaluate_auc``.
    Neither is an input to the prediction.
    """
    return _score(model, extract).selectExpr(
        "employee_number",
        "leave_probability",
        f"{risk_score()} AS risk_score",
        "attrition",
    )


def explain(
    model: AttritionModel, extract: DataFrame, num_reasons: int = 3
) -> DataFrame:
    """Return each current employee's attrition probability and top contributing attributes.

    Each reason has the attribute's name, the employee's value, and the factor by which that
    value multiplies their odds of leaving. Unused reasons are null if too few attributes raise the odds.
    """
    weights = model.pipeline.stages[-1].coefficients
    effects = (
        struct(
            [
                f"{literal(weight)} * {_feature_name(name)} AS effect",
                f"{literal(name)} AS attribute",
                f"CAST({name} AS string) AS value",
            ]
        )
        for name, weight in zip(ATTRIBUTES, weights.toArray())
    )
    columns = []
    for rank in range(num_reasons):
        reason, name = f"get(effects, {rank})", f"reason_{rank + 1}"
        reason_exprs = {
            name: f"{reason}.attribute",
            f"{name}_value": f"{reason}.value",
            f"{name}_odds_factor": f"round(exp({reason}.effect), 4)",
        }
        columns += [
            f"IF({reason}.effect > 0, {sql}, NULL) AS {key}"
            for key, sql in reason_exprs.items()
        ]
    return (
        _score(model, extract)
        .where(IS_CURRENT)
        .selectExpr("*", f"sort_array(array({', '.join(effects)}), false) AS effects")
        .selectExpr("employee_number", "leave_probability", *columns)
    )


def evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for the five-factor rule score.

    The result is exact and computed from counts per score. Probabilities are rounded to four
    decimals, so there are at most 10,001 distinct scores.
    """
    scorers = {
        "learned_model": "leave_probability",
        "five_factor_rules": "double(risk_score)",
    }
    scores = predictions.where(HAS_OUTCOME).selectExpr(
        explode_rows(
            {"scorer": literal(name), "score": sql} for name, sql in scorers.items()
        ),
        "attrition",
    )
    stayers_outranked = (
        "sum(stayers) OVER (PARTITION BY scorer ORDER BY score) - stayers / 2"
    )
    score_counts = (
        count_leavers(scores, ["scorer", "score"])
        .selectExpr("*", "employees - attrition_yes AS stayers")
        .selectExpr("*", f"{stayers_outranked} AS outranked")
    )
    auc_expr = "try_divide(sum(attrition_yes * outranked), double(sum(attrition_yes)) * sum(stayers))"
    return roll_up_counts(score_counts, ["scorer"], roc_auc=auc_expr)
