from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stayscope.operators import joins
from stayscope.session import default_settings


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate large inputs: disable auto-broadcast and treat keys with a few rows as skewed."""
    monkeypatch.setattr(joins, "SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 2)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
