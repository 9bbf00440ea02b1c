"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 ... ???",
    "  Leading,\ttabs\r\nand trailing  ",
    "ÉCOLE école ΟΔΟΣ İstanbul no\u00a0break\u2003 space \u00a0 end",
    "日本語のテキスト 😀 \x00 nul",
    "same same same same same same same same same same same same same same same",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id size row words hashes lot block key count score length offset piece sha1".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", lower(text))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.choice([0, 1, 1])
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with extra columns that may collide with operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip_longest(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
    extra_columns = [
        f"'extra' AS {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.repartition(partitions).selectExpr(
        "*", *extra_columns, "1 AS `dotted.name`"
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def runs_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search("Python|Pandas|InArrow|ExistingRDD", plan) is not None
