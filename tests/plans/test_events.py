from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql.functions import expr

from clickmill.plans.events import audits, counts, estimates, queries, sql
from tests.support import (
    NOON,
    add_rows,
    assert_rows,
    assert_same_rows,
    make_event_row,
    get_physical_plan,
    run_sql,
)


def make_daily_events_df(spark, num_rows, user_expr, day_offset_expr):
    return spark.range(num_rows, numPartitions=16).select(
        expr(user_expr).cast("string").alias("login_user_id"),
        expr(f"DATE '2024-03-01' + int({day_offset_expr})")
        .cast("timestamp_ntz")
        .alias("event_time"),
    )


def active_users(events_df):
    return estimates.active_users(estimates.build_daily_sketches(events_df))


def test_active_users_uses_calendar_day_window_and_counts_empty_user_id(spark):
    events_df = make_daily_events_df(
        spark, 5, "array('', 'a', 'a', 'b', NULL)[id]", "array(0, 0, 6, 7, 8)[id]"
    )
    assert_rows(
        active_users(events_df),
        [
            (date(2024, 3, 1), 2, 2, 2),
            (date(2024, 3, 7), 1, 1, 2),
            (date(2024, 3, 8), 1, 1, 2),
        ],
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    events_df = make_daily_events_df(spark, 900_000, "id", "id % 9")
    for row in active_users(events_df).collect():
        assert abs(row.day_users / 100_000 - 1) < 0.05
        assert abs(row.week_users / (100_000 * min(7, row.event_day.day)) - 1) < 0.05
    with_duplicates_df = active_users(events_df.union(events_df).repartition(3)).drop(
        "event_count"
    )
    assert_same_rows(
        with_duplicates_df, active_users(events_df).drop("event_count").toArrow()
    )


def test_find_frequent_users_detects_heavy_hitters_within_error_bound(spark):
    user_expr = (
        "CASE WHEN id % 3 = 0 THEN 'shared' WHEN id % 997 = 0 THEN concat('é', id % 3) "
        "WHEN id % 601 = 0 THEN '' WHEN id % 599 = 0 THEN '茶' WHEN id % 7 != 0 THEN string(id) END"
    )
    events_df = make_daily_events_df(spark, 2_000_000, user_expr, "0")
    exact_counts = Counter(events_df.dropna().toArrow()["login_user_id"].to_pylist())
    approx_counts = dict(estimates.find_frequent_users(events_df).collect())
    tolerance = 0.0005 * exact_counts.total()
    assert {"shared", "", "茶"} <= approx_counts.keys()
    assert all(
        exact_counts[user] >= tolerance >= abs(count - exact_counts[user])
        for user, count in approx_counts.items()
    )


def test_activity_quantiles_are_within_rank_error_bounds(spark, data_dir):
    counts_table = run_sql(
        "SELECT event_name, list(n) AS counts "
        "FROM (SELECT event_name, login_user_id, count(*) AS n FROM event_docs GROUP BY ALL) "
        "WHERE login_user_id IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    exact_counts = {
        row["event_name"]: np.array(row["counts"]) for row in counts_table.to_pylist()
    }
    quantiles = queries.approx_activity_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 3 * len(exact_counts)
    for event_name, percentile, user_count, value in quantiles:
        assert (
            user_count == len(exact_counts[event_name])
            and value in exact_counts[event_name]
        )
        assert 100 * np.mean(exact_counts[event_name] < value) <= percentile + 1
        assert 100 * np.mean(exact_counts[event_name] <= value) >= percentile - 1


def test_heavy_users_prunes_unused_nested_fields(spark, data_dir):
    plan = get_physical_plan(queries.heavy_users(spark, data_dir))
    assert "event_variable:struct<commodity_no:string>" in plan


def test_report_distinguishes_nulls_from_empty_strings(spark, tmp_path):
    event_args = [
        (None, "i"),
        ("", ""),
        ("u", None),
        ("u", "i", None),
        ("U", "i", "ugc_video"),
    ]
    rows = [make_event_row(i, *args) for i, args in enumerate(event_args * 10)]
    source = add_rows(
        tmp_path, "event_docs", [*rows[:-1], (99, NOON, None, "u", "", None)]
    )
    report = counts.report_on_events(spark, source, str(tmp_path / "out"))
    statements = (
        sql.NAME_COUNTS,
        sql.VARIABLE_COVERAGE,
        sql.HEAVY_USERS,
        sql.DAILY_ACTIVITY,
    )
    for df, statement in zip(report, statements, strict=True):
        assert_same_rows(df, run_sql(statement, tmp_path))


def test_lateness_has_microsecond_precision_across_dst_transition(spark, tmp_path):
    received_at = datetime(2024, 3, 10, 3, 30)
    hour = timedelta(hours=1)
    microsecond = timedelta.resolution
    event_times = [
        None,
        *(
            received_at - delay
            for delay in (
                -microsecond,
                hour,
                hour + microsecond,
                24 * hour + microsecond,
            )
        ),
    ]
    rows = [
        make_event_row(i, "u", received=received_at, happened=time)
        for i, time in enumerate(event_times)
    ]
    source = add_rows(tmp_path, "event_docs", rows)
    audit = audits.audit_events(spark, source, str(tmp_path / "out"))
    assert_rows(audit.lateness, [(date(2024, 3, 10), 5, 1, 1, 2, 1, date(2024, 3, 9))])


def test_spelling_variants_map_to_most_frequent_spelling_per_field(spark, tmp_path):
    # The misspellings are synthetic test data.
    event_args = [("7", "g1")] * 2 + [
        ("007", "G1 "),
        ("G1", "7"),
        ("", None, "E"),
        ("0", "70", "e"),
    ]
    add_rows(
        tmp_path,
        "event_docs",
        [make_event_row(i, *args) for i, args in enumerate(event_args)],
    )
    assert_rows(
        queries.spelling_variants(spark, str(tmp_path)),
        [
            ("login_user_id", "007", 1, "7", 2),
            ("commodity_no", "G1 ", 1, "g1", 2),
            ("event_name", "e", 1, "E", 1),
        ],
    )
