"""Tests for skew-resistant operators, compared against naive reference implementations."""

import io
import random
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from stayscope.operators import numbering
from stayscope.operators.grouping import (
    get_latest_rows,
    deduplicate_by_key,
    filter_unique_keys,
)
from stayscope.operators.joins import find_skewed_keys, lookup_join
from stayscope.operators.labels import restore_display_labels
from stayscope.operators.runs import find_state_run_starts
from stayscope.session import default_settings
from tests.builders import make_df
from tests.comparing import sort_rows, collect_sorted

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_row_number_by_key_is_ordered_across_64_bit_range(spark):
    rng = random.Random(1)
    boundary_keys = {
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in (16, 32, 48)
        for offset in (-1, 0)
    }
    keys = boundary_keys | {-(2**63), 2**63 - 1, *range(-20, 20)}
    keys |= {rng.randrange(-(2**63), 2**63) for _ in range(200)}

    numbered_df = numbering.add_row_number_by_key(
        make_df(spark, zip(keys), "key bigint"), "n", "key"
    )

    assert collect_sorted(numbered_df) == [
        (key, row_number) for row_number, key in enumerate(sorted(keys), start=1)
    ]


def test_running_totals_restart_in_each_group(spark):
    positions = [-(2**31), -65_537, -1, 0, 65_535, 65_536, 2**31 - 1]
    rows = [
        (group, position, len(group) + position % 5)
        for group in ("a", "bb")
        for position in positions
    ]
    df = make_df(spark, rows, "team string, position int, weight bigint")

    totals_df = numbering.with_running_totals(
        df, "weight", "position", ["team"], bits=32
    )

    def sum_weights_before(team: str, limit: int) -> int:
        return sum(
            weight
            for row_team, position, weight in rows
            if row_team == team and position < limit
        )

    assert collect_sorted(totals_df) == [
        (*row, sum_weights_before(*row[:2]), sum_weights_before(row[0], 2**31))
        for row in rows
    ]


def test_row_number_by_hash_is_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "IF(id = 0, NULL, string(id % 60)) AS a", "id DIV 60 AS b"
    )

    numbered_rows = collect_sorted(
        numbering.add_row_number_by_hash(df, "n", ["a", "b"])
    )

    assert sorted(n for _, _, n in numbered_rows) == list(range(1, 3001))
    assert (
        collect_sorted(
            numbering.add_row_number_by_hash(df.repartition(3), "n", ["a", "b"])
        )
        == numbered_rows
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_row_number_by_file_order_is_stable_across_splits_and_filters(
    spark, tmp_path, broadcast_limit
):
    session = spark.newSession()
    path = str(tmp_path / "rows")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.range(9000, numPartitions=3).write.option(
        "parquet.block.size", 4096
    ).parquet(path)

    numbered_rows = collect_sorted(
        numbering.add_row_number_by_file_order(session.read.parquet(path), "n")
    )
    with default_settings(session, {"spark.sql.files.maxPartitionBytes": "3000"}):
        filtered_rows = collect_sorted(
            numbering.add_row_number_by_file_order(
                session.read.parquet(path), "n"
            ).where("id >= 8000")
        )

    assert sorted(n for _, n in numbered_rows) == list(range(1, 9001))
    assert filtered_rows == numbered_rows[8000:]


def test_unique_key_filter_latest_rows_and_deduplication(spark):
    rows = [
        (1, None, "a"),
        (1, 5, "b"),
        (2, None, None),
        (3, 1, "c"),
        (3, 1, "c"),
        (None, 1, "d"),
    ]
    df = make_df(spark, rows, "key bigint, time int, value string")

    assert collect_sorted(filter_unique_keys(df, "key")) == [(2, None, None)]
    assert collect_sorted(get_latest_rows(df, ["key"], ["time"])) == [
        rows[5],
        rows[1],
        rows[2],
        rows[3],
    ]
    assert collect_sorted(deduplicate_by_key(df.where("key > 1"), "key")) == rows[2:4]


def test_display_labels_use_min_spelling_from_first_matching_source(spark):
    def make_labels_df(*values):
        return make_df(spark, zip(values), "department string")

    restored_df = restore_display_labels(
        make_labels_df("sales", "été", None),
        ["department"],
        make_labels_df("sales", "Sales  "),
        make_labels_df("SALES", "été", "Été"),
    )

    assert collect_sorted(restored_df) == [(None,), ("Sales",), ("Été",)]


@pytest.mark.parametrize("stickiness", [0.0, 0.7, 0.98])
def test_state_run_starts_match_sequential_scan_per_key(spark, stickiness):
    rng = random.Random(2)
    rows, expected = [], []
    for key, size in enumerate([1, 2, 3, 8, 40, 900]):
        timeline, state = [], None
        for minute in sorted(rng.sample(range(3000), size)):
            state = state if rng.random() < stickiness else rng.choice([None, "a", "b"])
            timeline.append(
                (key, datetime(2025, 3, 8) + timedelta(minutes=minute), state, minute)
            )
        runs = [list(run) for _, run in groupby(timeline, key=lambda row: row[2])]
        for prev_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None]):
            expected.append(
                (*run[0], prev_run and prev_run[-1][2:], next_run and next_run[0][1])
            )
        rows += timeline
    rng.shuffle(rows)
    df = make_df(spark, rows, "key bigint, time timestamp_ntz, state string, note int")

    assert collect_sorted(
        find_state_run_starts(df, "key", "time", ["state"], ["note"])
    ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_balanced_partitions(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE int(id) END AS key"
    events_df = spark.range(90_000).selectExpr("id", key_expr)
    lookup_df = spark.range(1, 60_000, 2).selectExpr("id AS key", "id * 2 AS value")

    with default_settings(spark, FORCE_SHUFFLE_CONF):
        salted_df = lookup_join(events_df, lookup_df, ["key"], how, spread_by="id")
        partition_counts_df = (
            salted_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
        assert collect_sorted(salted_df) == collect_sorted(
            events_df.join(lookup_df, "key", how)
        )

    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_small_lookup_table_is_broadcast_even_if_auto_broadcast_is_later_disabled(
    spark,
):
    joined_df = lookup_join(spark.range(1000), spark.range(10), ["id"])

    with default_settings(spark, FORCE_SHUFFLE_CONF), redirect_stdout(
        io.StringIO()
    ) as plan:
        joined_df.explain()

    assert "BroadcastHashJoin" in plan.getvalue()


def test_finds_all_skewed_keys_when_there_are_many(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    events_df = session.range(400_000).selectExpr(
        "IF(id < 300000, id % 150, id) AS key"
    )

    assert [
        key for key, _ in collect_sorted(find_skewed_keys(events_df, "key"))
    ] == list(range(150))
