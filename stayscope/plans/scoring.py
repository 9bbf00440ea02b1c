"""Training the attrition model on the warehouse, and scoring an extract with the saved model."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayscope.models import prediction
from stayscope.schema import StarSchema
from stayscope.sources.scratch import working_folder
from stayscope.sources.versions import VersionedFolder, VersionedTable

log = logging.getLogger(__name__)


class Scores(NamedTuple):
    """Persisted predictions, with the ROC AUC of the model and the rule score on the extract."""

    predictions: DataFrame
    quality: DataFrame


def train_model(star: StarSchema, folder: str) -> None:
    """Train a model on the star schema and save it as the current version under ``folder``.

    The three tables are joined once into a narrow scratch table, which is used for training.
    """
    spark = star.fact.sparkSession
    with working_folder(spark, "training") as scratch:
        training_table = VersionedTable(spark, scratch)
        training_table.replace(prediction.training_rows(star))
        model = prediction.train(training_table.read())
    with VersionedFolder(spark, f"{folder}/models").next_version() as version:
        model.save(version)


def load_model(spark: SparkSession, folder: str) -> prediction.AttritionModel:
    """Load the latest model saved by ``train_model`` under ``folder``."""
    version = VersionedFolder(spark, f"{folder}/models").require_current()
    return prediction.AttritionModel.load(spark, version.folder)


def score_extract(extract: DataFrame, folder: str) -> Scores:
    """Score an extract with the saved model and write predictions and metrics under ``folder``."""
    spark = extract.sparkSession
    predictions = VersionedTable(spark, f"{folder}/predictions")
    predictions.replace(prediction.predict(load_model(spark, folder), extract))
    metrics = VersionedTable(spark, f"{folder}/quality")
    metrics.replace(prediction.evaluate_auc(predictions.read()))
    scores = Scores(predictions.read(), metrics.read())
    auc_by_scorer = dict(scores.quality.select("scorer", "roc_auc").collect())
    log.info("area under the ROC curve: %s", auc_by_scorer)
    return scores
