"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Its output is materialized as Parquet, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from stayscope.llm.decontamination import drop_contaminated
from stayscope.llm.jaccard import drop_near_duplicates
from stayscope.llm.language import filter_by_language, train_language_models
from stayscope.llm.queries import packing_layout, read_table
from stayscope.llm.shingles import SimilarityConfig
from stayscope.sources.scratch import materialized


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
