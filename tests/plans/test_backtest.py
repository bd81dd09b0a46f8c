from datetime import datetime

import pytest

from clickmill.plans.goods import queries, sql
from tests.support import add_rows, assert_rows, make_event_row, run_sql

EARLY = datetime(2024, 3, 24, 23, 59)
LATE = datetime(2024, 3, 31)

POPULARITY_RESULT_SQL = f"""
WITH {sql.CLICKS_CTE}, sides AS (
    SELECT user_code, item_code,
           min(received_at::DATE) > (SELECT max(received_at::DATE) - 7 FROM clicks) AS is_new
    FROM clicks GROUP BY user_code, item_code
), judged AS (
    SELECT user_code, count_if(is_new) AS wanted FROM sides
    GROUP BY user_code HAVING bool_or(is_new) AND NOT bool_and(is_new)
), goods AS (
    SELECT item_code, count(*) AS users FROM sides WHERE NOT is_new GROUP BY item_code
), lists AS (
    SELECT * FROM (FROM judged, goods) LEFT JOIN sides USING (user_code, item_code)
    WHERE is_new IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY users DESC, item_code) <= 10
)
SELECT count(DISTINCT user_code) AS user_count, count(*) AS listed,
       count(DISTINCT item_code) AS distinct_goods, count(is_new) AS hits,
       count(DISTINCT user_code) FILTER (is_new) / user_count AS hit_rate,
       hits / (SELECT sum(wanted) FROM judged) AS recall
FROM lists
"""


def test_backtest_metrics_match_reference_sql(spark, data_dir):
    metrics = (
        queries.recommender_backtest(spark, data_dir).toPandas().set_index("method")
    )
    (expected,) = run_sql(POPULARITY_RESULT_SQL, data_dir).to_pylist()
    assert metrics.loc["popularity"].to_dict() == pytest.approx(expected)
    assert (metrics.user_count == expected["user_count"]).all() and len(metrics) == 4
    assert (
        metrics.listed["explicit_als"]
        == metrics.listed["implicit_als"]
        == expected["listed"]
    )


def test_backtest_avoids_holdout_leakage_and_excludes_seen_items(spark, tmp_path):
    train_clicks = [("", "a"), ("loyal", "a"), ("loyal", "b"), (None, "c")]
    holdout_clicks = [
        ("", "a"),
        ("", "b"),
        ("", "b"),
        ("", "unheard of"),
        ("loyal", "a"),
        ("new", "a"),
    ]
    clicks = [(*pair, EARLY) for pair in train_clicks] + [
        (*pair, LATE) for pair in holdout_clicks
    ]
    rows = [
        make_event_row(i, user, item, received=time)
        for i, (user, item, time) in enumerate(clicks)
    ]
    add_rows(tmp_path, "event_docs", rows)
    metrics_df = queries.recommender_backtest(spark, str(tmp_path)).drop("method")
    assert_rows(metrics_df, [(1, 1, 1, 1, 1.0, 0.5)] * 4)
