"""Tests for the ML models, using brute-force checks and accuracy on a later extract."""

import numpy as np
import pandas as pd
import pytest

from stayscope.models import clusters, prediction, rule_tree, rule_weights
from stayscope.plans import scoring
from stayscope.queries import learning
from stayscope.schema import RATINGS
from stayscope.sources.inputs import InputTables
from tests.builders import (
    DirtyDataGenerator,
    employee,
    make_df,
    make_star,
    write_tables,
)
from tests.comparing import connect_duckdb, collect_sorted

OUTCOMES_SQL = """
    SELECT (lower(rtrim(over_time, ' ')) = 'yes')::INTEGER AS over_time, job_satisfaction,
           work_life_balance, environment_satisfaction, years_at_company,
           (lower(rtrim(attrition, ' ')) = 'yes')::INTEGER AS has_left
    FROM dw_fact JOIN dw_job USING (job_key) WHERE lower(rtrim(attrition, ' ')) IN ('yes', 'no')"""
CURRENT_EMPLOYEES_SQL = (
    "SELECT * FROM dw_fact WHERE lower(rtrim(attrition, ' ')) = 'no'"
)
LABELS = """
    SELECT employee_number, lower(trim(any_value(attrition), ' ')) AS label FROM employee_raw
    WHERE employee_number IS NOT NULL GROUP BY ALL HAVING count(*) = 1"""


@pytest.fixture(scope="module")
def sample(spark, data_root) -> InputTables:
    return InputTables(spark, str(data_root / "sf0.01"))


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request, sample, tmp_path) -> str:
    if request.param == "sample":
        return sample.folder
    return (
        DirtyDataGenerator(seed=3).write(tmp_path)
        if request.param == "messy"
        else write_tables(tmp_path)
    )


@pytest.fixture(scope="module")
def model_folder(sample, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    scoring.train_model(sample.star, path)
    return path


def area_under_curve(scores: pd.Series, has_left: pd.Series) -> float:
    score_diffs = scores[has_left].to_numpy()[:, None] - scores[~has_left].to_numpy()
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def test_penalised_likelihood_gradient_is_zero_at_fitted_rule_weights(spark, folder):
    facts = connect_duckdb(folder).sql(OUTCOMES_SQL).df()
    is_low = facts[
        ["job_satisfaction", "work_life_balance", "environment_satisfaction"]
    ].isin([1, 2])
    features = np.column_stack(
        [np.ones(len(facts)), facts.over_time, is_low, facts.years_at_company < 2]
    )

    fit = learning.risk_weight_fit(spark, folder).collect()

    assert [row.factor for row in fit] == ["intercept", *facts.columns[:-1]]
    assert [row.rule_points for row in fit] == [None, 30, 20, 20, 10, 10]
    weights = np.log([row.odds_ratio for row in fit])
    residuals = 1 / (1 + np.exp(-features @ weights)) - facts.has_left.to_numpy()
    assert features.T @ residuals + weights == pytest.approx(np.zeros(6), abs=1e-6)


def test_rule_weights_stay_finite_under_perfect_separation(spark):
    flags = enumerate(["Yes", "No"] * 500)
    star = make_star(
        spark, [employee(n, over_time=flag, attrition=flag) for n, flag in flags]
    )

    fit = rule_weights.fit_rule_weights(star.fact, star.job)

    odds_ratios = dict(fit.select("factor", "odds_ratio").collect())
    assert 100 < odds_ratios["over_time"] < 1e6
    assert odds_ratios["job_satisfaction"] == 1


def test_segments_cover_each_fact_once_with_correct_counts(spark, sample, folder):
    facts = connect_duckdb(folder).sql(OUTCOMES_SQL).df()

    segments = learning.attrition_rule_tree(spark, folder).toPandas()

    assert list(segments.segment_id) == list(range(1, len(segments) + 1))
    assert len(segments) <= 16
    assert len(segments) == 1 or segments.employees.min() >= 15
    match_counts = np.zeros(len(facts))
    for _, segment in segments.iterrows():
        out_of_bounds = [
            (facts[name] < segment[f"{name}_min"])
            | (facts[name] > segment[f"{name}_max"])
            for name in rule_tree.FACTORS
        ]
        in_segment = ~np.any(out_of_bounds, axis=0)
        match_counts += in_segment
        assert (in_segment.sum(), facts.has_left[in_segment].sum()) == tuple(
            segment.iloc[-2:]
        )
    assert (match_counts == 1).all()

    if folder == sample.folder:
        baseline = facts.groupby([facts.over_time, facts.years_at_company < 2]).has_left
        squared_error = (
            segments.attrition_yes * (1 - segments.attrition_yes / segments.employees)
        ).sum()
        assert squared_error <= 0.99 * (baseline.sum() * (1 - baseline.mean())).sum()


@pytest.mark.parametrize(("leavers", "sizes"), [(14, [29]), (15, [15, 15])])
def test_split_requires_fifteen_employees_per_leaf(spark, leavers, sizes):
    leaver_rows = [
        employee(n, attrition="Yes", years_at_company=-3) for n in range(leavers)
    ]
    star = make_star(
        spark, leaver_rows + [employee(n, years_at_company=-2) for n in range(100, 115)]
    )

    segments = rule_tree.learn_segments(star.fact, star.job).collect()

    assert [segment.employees for segment in segments] == sizes


def assert_clusters_converged(members: pd.DataFrame, facts: pd.DataFrame) -> None:
    employees = facts.merge(members, on="snapshot_id", validate="one_to_one")
    ratings = list(RATINGS)
    centroids = employees.groupby("cluster_id")[ratings].mean()
    assert len(employees) == len(facts) == len(members)
    assert list(centroids.index) == list(
        range(1, min(6, len(employees[ratings].drop_duplicates())) + 1)
    )
    assert (employees.groupby(ratings).cluster_id.nunique() == 1).all()
    distances = (
        (employees[ratings].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(employees)), employees.cluster_id - 1]
    assert employees.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (
        distances.min(axis=1, initial=np.inf) < assigned_distances
    ).sum() <= 0.02 * len(employees)


def test_employees_are_assigned_to_nearest_centroid(spark, sample, folder):
    facts = connect_duckdb(folder).sql(CURRENT_EMPLOYEES_SQL).df()

    members = learning.workforce_clusters(spark, folder).toPandas()

    assert_clusters_converged(members, facts)
    if folder == sample.folder:
        assert (
            members.squared_distance.mean()
            <= 0.6 * facts[list(RATINGS)].var(ddof=0).sum()
        )


def test_cluster_seeding_includes_rare_rating_combinations(spark):
    grid_exprs = [
        f"int(id DIV {6**i} % 6) AS {rating}" for i, rating in enumerate(RATINGS)
    ]
    outlier_exprs = [f"int(id * 5) AS {rating}" for rating in RATINGS]
    grid_df = spark.range(2 * 6**5).selectExpr("id AS snapshot_id", *grid_exprs)
    fact = grid_df.union(spark.range(-300, -297).selectExpr("id", *outlier_exprs))

    clustering = clusters.cluster_by_ratings(fact.selectExpr("*", "'No' AS attrition"))

    members = clustering.members.toPandas()
    assert_clusters_converged(members, fact.toPandas())
    assert members.cluster_id.value_counts().min() == 3
    sizes = dict(clustering.profiles.select("cluster_id", "employees").collect())
    assert sizes == members.cluster_id.value_counts().to_dict()


def test_few_distinct_ratings_get_one_cluster_each(spark):
    star = make_star(spark, [employee(n, job_satisfaction=n % 3) for n in range(9)])

    members = clusters.cluster_by_ratings(star.fact).members

    assert collect_sorted(members.drop("snapshot_id").distinct()) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_segments_and_clusters_do_not_depend_on_partitioning(sample):
    def fit_models(fact) -> tuple:
        members = clusters.cluster_by_ratings(fact).members
        return collect_sorted(
            rule_tree.learn_segments(fact, sample.job)
        ), collect_sorted(members)

    assert fit_models(sample.fact) == fit_models(sample.fact.repartition(5))


def test_model_has_higher_auc_than_rules_on_later_extract(sample, model_folder):
    scores = scoring.score_extract(sample.extract, model_folder)

    employees = scores.predictions.toPandas().merge(
        connect_duckdb(sample.folder).sql(LABELS).df()
    )
    employees = employees[employees.label.isin(["yes", "no"])]
    has_left = employees.label == "yes"
    model_auc = area_under_curve(employees.leave_probability, has_left)
    rules_auc = area_under_curve(employees.risk_score, has_left)
    assert model_auc >= 0.72
    assert model_auc > rules_auc
    assert employees.leave_probability.mean() == pytest.approx(
        has_left.mean(), abs=0.03
    )
    reported_auc = dict(scores.quality.select("scorer", "roc_auc").collect())
    assert reported_auc == pytest.approx(
        {"learned_model": model_auc, "five_factor_rules": rules_auc}
    )


def test_every_non_duplicated_employee_gets_a_probability(
    spark, sample, folder, model_folder
):
    scores = collect_sorted(learning.attrition_prediction(spark, folder))

    labels = connect_duckdb(folder).sql(LABELS).fetchall()
    assert [number for number, _ in scores] == sorted(number for number, _ in labels)
    assert all(0 <= probability <= 1 for _, probability in scores)
    if folder == sample.folder:
        saved_model_scores = prediction.predict(
            scoring.load_model(spark, model_folder), sample.extract
        )
        assert scores == collect_sorted(
            saved_model_scores.select("employee_number", "leave_probability")
        )


def test_label_id_and_protected_attributes_do_not_affect_scores(spark, model_folder):
    employees = [
        employee(1),
        employee(2, attrition="Yes"),
        employee(
            3, attrition=None, gender="Female", marital_status="Unmarried", age=19
        ),
        employee(4, over_time=" NO ", department="never seen"),
        dict.fromkeys(employee(5)) | {"employee_number": 5},
    ]

    scores = prediction.predict(
        scoring.load_model(spark, model_folder), make_df(spark, employees)
    )

    *equivalent_scores, all_null_score = (
        row.leave_probability for row in sorted(scores.collect())
    )
    assert len(set(equivalent_scores)) == 1
    assert 0.05 < all_null_score < 0.2


def test_reasons_are_top_features_by_ablation_odds_ratio(spark, model_folder):
    model = scoring.load_model(spark, model_folder)
    base_row = employee(
        0, over_time="Yes", job_satisfaction=1, years_at_company=0, monthly_income=3000
    )
    ablated_rows = [
        base_row | {"employee_number": number, attribute: None}
        for number, attribute in enumerate(prediction.ATTRIBUTES, start=1)
    ]
    scores = sorted(
        prediction.predict(model, make_df(spark, [base_row, *ablated_rows])).collect()
    )
    base_odds, *ablated_odds = (
        row.leave_probability / (1 - row.leave_probability) for row in scores
    )
    odds_ratios = dict(
        zip(prediction.ATTRIBUTES, (base_odds / odds for odds in ablated_odds))
    )
    # Income is measured relative to job level, so nulling job_level also removes the income effect.
    odds_ratios["job_level"] /= odds_ratios["monthly_income"]
    factors = sorted(
        ((factor, attribute) for attribute, factor in odds_ratios.items()), reverse=True
    )

    leaver = employee(1, attrition="Yes")
    (explanation,) = prediction.explain(
        model, make_df(spark, [base_row, leaver])
    ).collect()

    assert explanation.leave_probability == scores[0].leave_probability
    for rank, (factor, attribute) in enumerate(factors[:3], start=1):
        assert explanation[f"reason_{rank}"] == attribute
        assert explanation[f"reason_{rank}_value"] == str(base_row[attribute])
        assert explanation[f"reason_{rank}_odds_factor"] == pytest.approx(
            factor, rel=1e-3
        )


def test_rare_category_and_extreme_income_affect_scores(spark, tmp_path):
    def make_training_row(n: int) -> dict:
        department = "AB"[n % 2]
        income = 1000 * 3 ** (n // 2 % 2)
        has_left = n // 4 % 20 < 1 + 5 * (department == "B") + 3 * (income == 1000)
        return employee(
            n,
            department=department,
            monthly_income=income,
            attrition="Yes" if has_left else "No",
        )

    rare_rows = [
        employee(-n, department="Rare", attrition="Yes", monthly_income=1000)
        for n in range(1, 10)
    ]
    scoring.train_model(
        make_star(spark, [*map(make_training_row, range(12_000)), *rare_rows]),
        str(tmp_path),
    )
    cases = [("Rare", 3000), ("Unseen", 3000), ("Unseen", 150_000), ("Unseen", 900_000)]
    extract = [
        employee(n, department=name, monthly_income=income)
        for n, (name, income) in enumerate(cases)
    ]

    scores = prediction.predict(
        scoring.load_model(spark, str(tmp_path)), make_df(spark, extract)
    )

    assert (
        np.diff([row.leave_probability for row in sorted(scores.collect())]) < 0
    ).all()


def test_every_current_employee_has_an_explanation(spark, sample):
    explanations = learning.attrition_prediction_reasons(
        spark, sample.folder
    ).toPandas()

    labels = connect_duckdb(sample.folder).sql(LABELS).df()
    assert sorted(explanations.employee_number) == sorted(
        labels.employee_number[labels.label == "no"]
    )
    factors = explanations.filter(like="odds_factor").fillna(1).to_numpy()
    assert (factors >= 1).all()
    assert (np.diff(factors) <= 0).all()
