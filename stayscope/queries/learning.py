"""Attrition models trained on the existing warehouse."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.models import clusters, prediction, rule_tree, rule_weights
from stayscope.plans import scoring
from stayscope.sources.inputs import InputTables
from stayscope.sources.scratch import new_scratch_path
from stayscope.sources.versions import VersionedTable


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an odds ratio for each risk rule, for comparison with its manually assigned points."""
    tables = InputTables(spark, data_dir)
    return rule_weights.fit_rule_weights(tables.fact, tables.job)


def attrition_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to sixteen risk segments, and their thresholds, from the five risk factors."""
    tables = InputTables(spark, data_dir)
    return rule_tree.learn_segments(tables.fact, tables.job)


def workforce_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current employees to six clusters by their ratings, and save the cluster profiles."""
    clustering = clusters.cluster_by_ratings(InputTables(spark, data_dir).fact)
    VersionedTable(spark, new_scratch_path(spark, "cluster-profiles")).replace(
        clustering.profiles
    )
    return clustering.members


def _trained_model_folder(tables: InputTables) -> str:
    folder = new_scratch_path(tables.spark, "prediction")
    scoring.train_model(tables.star, folder)
    return folder


def attrition_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the warehouse and predict attrition probability for each employee in the extract."""
    tables = InputTables(spark, data_dir)
    scores = scoring.score_extract(tables.extract, _trained_model_folder(tables))
    return scores.predictions.select("employee_number", "leave_probability")


def attrition_prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each current employee's predicted risk."""
    tables = InputTables(spark, data_dir)
    model = scoring.load_model(spark, _trained_model_folder(tables))
    return prediction.explain(model, tables.extract)
