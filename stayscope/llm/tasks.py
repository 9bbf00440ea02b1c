"""Helpers for running NumPy and Arrow code on executors over size-bounded chunks of rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.llm.frames import temp_column_name
from stayscope.sources.executors import ship_library

Columns = Mapping[str, Any]

# Kept small because intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of at most ``max_bytes``; an oversized row gets its own batch."""
    buffer, buffered_bytes = [], 0
    for part in (
        part for batch in batches for part in _bisect_batch(batch, max_bytes // 4)
    ):
        if buffer and buffered_bytes + part.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(part)
        buffered_bytes += part.nbytes
    if buffer:
        yield pa.concat_batches(buffer)
    # Python workers are reused, and the next task may need the memory for something else.
    pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``df.mapInArrow`` with a ``transform`` that yields mappings of column name to values."""
    _prepare_session(df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(chunk, arrow_schema) for chunk in transform(batches)
        ),
        schema,
    )


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk of rows. It may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(transform, split_batches(batches, max_bytes)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``transform`` per group. The caller must bound group sizes."""
    _prepare_session(left.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def transform_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return _table(transform(left_table, right_table), arrow_schema)

    def group_by_keys(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return df.toDF(*df.columns).groupBy(*keys)

    return (
        group_by_keys(left)
        .cogroup(group_by_keys(right))
        .applyInArrow(transform_group, schema)
    )


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns that ``compute`` derives row by row from ``source``."""
    _prepare_session(df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def compute_in_chunks(values: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"source": values})])
        results = [
            _to_record_batch(compute(chunk["source"]), arrow_schema) for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    compute_udf = F.arrow_udf(compute_in_chunks, schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, compute_udf(source))
        .withColumns({name: F.col(result_col)[name] for name in arrow_schema.names})
        .drop(result_col)
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES)


def _bisect_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _bisect_batch(batch[: len(batch) // 2], max_bytes)
        yield from _bisect_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
    return pa.record_batch(arrays, schema=arrow_schema)


def _table(chunks: Iterable[Columns], arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        (_to_record_batch(chunk, arrow_schema) for chunk in chunks), arrow_schema
    )
