"""Tests that results are unchanged when a task fails partway through and is retried."""

import uuid
from itertools import islice

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from stayscope.llm import queries
from stayscope.llm.scoring import score_documents
from tests.comparing import collect_sorted


def scores_with_many_rare_entries(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    scored = score_documents(docs, queries.in_fold(2, 7), max_broadcast_entries=1000)
    return scored.selectExpr("doc_id", "n_known", "train_tokens", "round(score, 3)")


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.archived_pages,
        queries.packed_documents,
        queries.stored_tokens,
        scores_with_many_rare_entries,
    ],
)
def test_python_task_retries_do_not_change_results(
    spark, data_root, tmp_path, monkeypatch, query
):
    folder = str(data_root / "sf0.001")
    map_in_arrow = DataFrame.mapInArrow
    expected = collect_sorted(query(spark, folder))

    def map_with_failures(df, transform, schema):
        def fail_first_attempt(batches):
            if TaskContext.get().attemptNumber() == 0:
                yield from islice(transform(batches), 1)
                (tmp_path / uuid.uuid4().hex).touch()
                raise ConnectionError("a loss made up for the test")
            yield from transform(batches)

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", map_with_failures)

    assert collect_sorted(query(spark, folder)) == expected
    assert expected and any(tmp_path.iterdir())
