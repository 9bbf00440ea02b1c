"""Write accepted and rejected rows to separate partitions after validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscope.sources.files import SharedPath
from stayscope.sources.writing import write_parquet

ACCEPTED = "outcome=accepted"
REFUSED = "outcome=refused"
OUTCOME = "IF(reason IS NULL, 'accepted', 'refused')"


@dataclass(frozen=True)
class OutcomeFolders:
    """The two partition folders written by ``write_partitioned_by_outcome``."""

    spark: SparkSession
    accepted_path: str
    refused_path: str
    columns: StructType

    @property
    def accepted(self) -> DataFrame:
        schema = StructType([field for field in self.columns if field.name != "reason"])
        return self.spark.read.schema(schema).parquet(self.accepted_path)

    @property
    def refused(self) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(self.refused_path)


def write_partitioned_by_outcome(
    validated_df: DataFrame, folder: str
) -> OutcomeFolders:
    """Write rows to a new ``folder``, partitioned by outcome; a null ``reason`` means accepted.

    Uses a single write, so validation runs once and each row goes to exactly one partition.
    """
    spark = validated_df.sparkSession
    labelled_df = validated_df.selectExpr("*", f"{OUTCOME} AS outcome")
    write_parquet(labelled_df, folder, partition_by=["outcome"], folders_per_task=2)
    paths = [f"{folder}/{ACCEPTED}", f"{folder}/{REFUSED}"]
    for path in paths:
        SharedPath(spark, path).make_folder()
    return OutcomeFolders(spark, *paths, validated_df.schema)
