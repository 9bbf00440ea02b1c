"""Tests for streaming jobs with late and duplicate changes, arbitrary batch boundaries, and crashes."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayscope.sources.inputs import InputTables
from stayscope.streaming.alerts import HighRiskAlerts
from stayscope.streaming.feed import ChangeFeedJob, backfill, read_change_feed
from stayscope.streaming.ingest import FactAppend, StagingIngest
from stayscope.streaming.kpis import DepartmentAttrition, WeeklyExits
from stayscope.streaming.ledger import Ledger
from tests.builders import (
    CHANGE_SCHEMA,
    DirtyDataGenerator,
    make_arrow_table,
    make_change,
    make_df,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, collect_sorted
from tests.observing import rows_moved

JOBS = {
    "stream_staging_ingest": StagingIngest,
    "stream_fact_append": FactAppend,
    "stream_attrition_by_department": DepartmentAttrition,
    "stream_weekly_exits": WeeklyExits,
    "stream_high_risk_alerts": HighRiskAlerts,
}


def feed_batches(job: ChangeFeedJob, feed_dir: Path, *batches: list[dict]) -> None:
    """Write one feed file per batch and run the job to completion, one file per micro-batch."""
    feed_dir.mkdir(exist_ok=True)
    for batch in batches:
        pq.write_table(
            make_arrow_table(batch, CHANGE_SCHEMA),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
    job.start(
        read_change_feed(job.spark, str(feed_dir), files_per_batch=1)
    ).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_reference_sql_after_out_of_order_batches_and_crash(
    spark, tmp_path, name
):
    generator = DirtyDataGenerator(seed=5)
    changes = generator.changes()
    star = generator.star([generator.record(number) for number in range(300)])
    tables = InputTables(spark, write_tables(tmp_path, changes=changes, star=star))
    dimensions = (tables.job, tables.employee) if JOBS[name] is FactAppend else ()
    random.Random(6).shuffle(changes)

    class FailAfterStoreJob(JOBS[name]):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("stored, but the progress was not saved")

    def make_job(job_class: type[ChangeFeedJob] = JOBS[name]) -> ChangeFeedJob:
        return job_class(spark, str(tmp_path / "job"), *dimensions)

    assert make_job().result().isEmpty()
    feed_batches(make_job(), tmp_path / "feed", changes[:400])
    with pytest.raises(StreamingQueryException, match="not saved"):
        feed_batches(make_job(FailAfterStoreJob), tmp_path / "feed", changes[400:900])
    feed_batches(make_job(), tmp_path / "feed", [], changes[900:] + changes[:20])

    assert_matches_reference_sql(name, make_job().result().toArrow(), tables.folder)


def test_late_change_retracts_one_alert_and_raises_another(spark, tmp_path):
    job = HighRiskAlerts(spark, str(tmp_path / "job"))
    at_risk = {"over_time": "Yes", "job_satisfaction": 1, "work_life_balance": 1}

    def feed_and_collect_alerts(*changes: dict) -> list[tuple]:
        feed_batches(job, tmp_path / "feed", list(changes))
        return collect_sorted(
            job.result().select("change_id", "risk_score", "previous_score")
        )

    march = make_change(1, 7, "2025-03-01", **at_risk)
    may = make_change(2, 7, "2025-05-01", **at_risk)
    assert feed_and_collect_alerts(march, may) == [(1, 70, None)]
    assert feed_and_collect_alerts(make_change(3, 7, "2025-02-01", **at_risk)) == [
        (3, 70, None)
    ]
    assert feed_and_collect_alerts(make_change(4, 7, "2025-04-01")) == [
        (2, 70, 0),
        (3, 70, None),
    ]


def test_backfilled_job_continues_with_live_feed(spark, tmp_path):
    job = DepartmentAttrition(spark, str(tmp_path / "job"))
    history = [
        make_change(n, n, "2025-01-01", department="Old", attrition="Yes")
        for n in (1, 2)
    ]
    backfill(job, make_df(spark, history, CHANGE_SCHEMA))
    assert collect_sorted(job.result()) == [("old", 2, 2, 100)]

    (tmp_path / "feed").mkdir()
    rehire = make_change(3, 1, "2025-02-01", department="New")
    pq.write_table(
        make_arrow_table([rehire], CHANGE_SCHEMA), tmp_path / "feed/live.parquet"
    )
    query = job.start(
        read_change_feed(spark, str(tmp_path / "feed")), interval="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted(job.result()) == [("new", 1, 0, 0), ("old", 1, 1, 100)]


def test_staged_and_quarantined_records_preserve_all_columns(spark, tmp_path):
    job = StagingIngest(spark, str(tmp_path / "job"))
    complete = make_change(1, 7, "2025-03-01", department=" ", education_field=None)
    incomplete = make_change(2, None, None, age=None)

    feed_batches(job, tmp_path / "feed", [complete, incomplete, complete])

    assert [row.asDict() for row in job.staging.read().collect()] == [complete]
    assert [row.asDict() for row in job.quarantine.read().collect()] == [
        incomplete | {"missing_columns": "age,effective_at,employee_number"}
    ]


def test_partially_written_batch_is_completed_without_duplicates(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"), CHANGE_SCHEMA, "entered_at")
    changes = [
        make_change(n, n, "2025-01-01", entered_at=datetime(2025, n, 1))
        for n in range(1, 7)
    ]
    batch_df = make_df(spark, changes, CHANGE_SCHEMA)
    ledger.append(batch_df.where("change_id IN (2, 5)"))

    ledger.append(ledger.unseen(batch_df))

    assert collect_sorted(ledger.read()) == collect_sorted(batch_df)
    assert collect_sorted(ledger.read([202503]).select("change_id")) == [(3,)]


def test_orphaned_files_from_interrupted_write_are_never_committed(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), CHANGE_SCHEMA, "entered_at")
    changes = [make_change(1, 7, "2025-01-01")]
    finished_task_dir = (
        tmp_path / "v000001/_temporary/0/task_202501010000_0001_m_000000/month=202501"
    )
    finished_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(changes, CHANGE_SCHEMA),
        finished_task_dir / "part-00000.parquet",
    )

    ledger.append(ledger.unseen(make_df(spark, changes, CHANGE_SCHEMA)))

    assert ledger.read().count() == 1


@pytest.mark.parametrize("kind", [HighRiskAlerts, DepartmentAttrition])
def test_single_change_after_large_history_reads_and_writes_few_rows(
    spark, tmp_path, kind
):
    batch_sizes = []

    class RowCountingJob(kind):
        def store(self, batch_df, batch_id):
            batch_sizes.append(batch_df.count())
            super().store(batch_df, batch_id)

    job = RowCountingJob(spark, str(tmp_path / "job"))
    at_risk = {"over_time": "Yes", "job_satisfaction": 1, "work_life_balance": 1}
    history = [make_change(n, n // 3, f"2025-0{n % 3 + 1}-10") for n in range(60_000)]
    department_change = make_change(-1, 77, "2025-03-20", department="New", **at_risk)
    feed_batches(job, tmp_path / "feed", history)
    count_before = job.result().count()

    with rows_moved(spark) as io_metrics:
        feed_batches(job, tmp_path / "feed", [department_change])

    assert job.result().count() == count_before + 1
    assert (
        batch_sizes[-1] <= 2
        and io_metrics.written <= 3
        and io_metrics.read < len(history) / 12
    )


def test_alerts_recover_from_crash_between_table_writes(spark, tmp_path, monkeypatch):
    changes = DirtyDataGenerator(seed=7).changes()
    random.Random(8).shuffle(changes)
    job = HighRiskAlerts(spark, str(tmp_path / "job"))
    feed_batches(job, tmp_path / "feed", changes[:500])

    for table, batch in [(job.edges, changes[500:900]), (job.scores, [])]:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(table, "append", lambda *_: 1 / 0)
            feed_batches(job, tmp_path / "feed", batch)
    march_changes = [
        row
        for row in changes[900:]
        if row["effective_at"] and row["effective_at"].month == 3
    ]
    feed_batches(job, tmp_path / "feed", march_changes, changes[900:])

    input_dir = write_tables(tmp_path, changes=changes)
    assert_matches_reference_sql(
        "stream_high_risk_alerts", job.result().toArrow(), input_dir
    )


def test_backfill_resumes_from_failed_batch(spark, tmp_path):
    archive_df = make_df(
        spark, [make_change(n, n, "2025-01-01") for n in range(9)], CHANGE_SCHEMA
    )
    change_ids_per_batch = []

    class FailOnceJob(StagingIngest):
        def store(self, batch_df, batch_id):
            change_ids_per_batch.append(
                [
                    change_id
                    for (change_id,) in collect_sorted(batch_df.select("change_id"))
                ]
            )
            if len(change_ids_per_batch) == 2:
                raise RuntimeError("lost")
            super().store(batch_df, batch_id)

    with pytest.raises(StreamingQueryException, match="lost"):
        backfill(FailOnceJob(spark, str(tmp_path)), archive_df)
    backfill(job := FailOnceJob(spark, str(tmp_path)), archive_df)

    assert change_ids_per_batch == [[0, 1, 2], [3, 4, 5], [3, 4, 5], [6, 7, 8]]
    assert job.result().count() == 9


def test_compaction_limits_files_per_partition_without_rewriting_large_files(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path), "change_id bigint, day date", "day")
    day_expr = "DATE '2025-03-01' AS day"
    ledger.append(spark.range(100, 100_000).selectExpr("id AS change_id", day_expr))
    initial_files = ledger.read().inputFiles()

    for batch_id in range(16):
        ledger.append(
            spark.range(batch_id, batch_id + 1).selectExpr("id AS change_id", day_expr),
            batch_id,
        )
        assert len(ledger.read().inputFiles()) <= 7

    assert set(initial_files) < set(ledger.read().inputFiles())
    assert ledger.read().count() == ledger.read().distinct().count() == 99_916
    assert len(list(tmp_path.rglob("*.parquet"))) <= 12
