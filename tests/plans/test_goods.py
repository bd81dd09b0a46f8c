from collections import Counter
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from clickmill.models.factorization import AlsSettings
from clickmill.models.recommender import Recommender
from clickmill.plans.goods import queries, sql
from clickmill.plans.goods.ids import merge_new_codes, write_id_tables
from clickmill.plans.goods.rating_table import merge_daily_clicks
from clickmill.plans.goods.training import (
    refresh_recommender,
    retrain_recommender,
    train_recommender,
)
from clickmill.plans.serving.lists import serve_recommendations
from clickmill.plans.serving.monitoring import check_consistency
from tests.support import (
    add_clicks,
    add_rows,
    assert_rows,
    find_connected_components,
    make_event_row,
    get_physical_plan,
    root_mean_square,
    run_sql,
    corrupt_files,
)

GRID_CLICKS = [
    (f"u{user}", f"i{item}")
    for user in range(8)
    for item in range(8)
    if (user + item) % 3
]


@pytest.fixture(scope="module")
def pairs(data_dir):
    return run_sql(f"WITH {sql.CLICKS_CTE} SELECT * FROM pairs", data_dir).to_pandas()


def test_click_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(event_name,click_goodsDetails)" in get_physical_plan(
        queries.click_log(spark, data_dir)
    )


def test_id_tables_use_code_point_order_and_reject_overwrite(spark, tmp_path):
    source = add_clicks(tmp_path, [("a", None), ("Z", "9"), ("", "10"), (None, "x")])
    tables = write_id_tables(spark, source, str(tmp_path / "ids"))
    with pytest.raises(FileExistsError):
        write_id_tables(spark, source, str(tmp_path / "ids"))
    assert_rows(tables.saved_users, enumerate(["", "Z", "a"]))
    assert_rows(tables.saved_goods, enumerate(["10", "9", "x"]))


def test_merge_new_codes_skips_orphan_factor_ids_and_keeps_ids_stable(spark, tmp_path):
    source = add_clicks(tmp_path, [("old", "x"), ("b", "x"), ("a", None)])
    model_dir = tmp_path / "model"
    add_rows(model_dir, "saved_users", [(3, "old")])
    add_rows(model_dir, "user_factors", [(8, [1.0])])
    add_rows(model_dir, "saved_goods", [])
    add_rows(model_dir, "goods_factors", [])
    for is_new in (True, False):
        merged = merge_new_codes(spark, source, str(model_dir), str(model_dir))
        assert_rows(
            merged.saved_users, [(3, "old", False), (9, "a", is_new), (10, "b", is_new)]
        )
        assert_rows(merged.saved_goods, [(0, "x", is_new)])


def test_daily_merge_is_idempotent_and_keeps_latest_time_on_late_clicks(
    spark, tmp_path
):
    day1, day2, day3 = (datetime(2024, 3, day) for day in (1, 2, 3))
    clicks = [
        make_event_row(1, "u", "i", received=day1, happened=day1),
        make_event_row(2, "u", "i", received=day2, happened=day2),
        make_event_row(3, "u", "i", received=day3, happened=day1),
        make_event_row(4, "v", "i", received=day3, happened=None),
    ]
    source = add_rows(tmp_path, "event_docs", clicks)
    target = str(tmp_path / "ratings")
    assert_rows(
        merge_daily_clicks(spark, source, target, "2024-03-03"),
        [("u", "i", 2, 2, day2)],
    )
    for _ in range(2):
        ratings_df = merge_daily_clicks(spark, source, target)
        assert_rows(ratings_df, [("u", "i", 3, 3, day2), ("v", "i", 1, 1, None)])


def test_incremental_merges_within_a_day_do_not_double_count(spark, tmp_path):
    def merge_batch(source_name, day, *hours):
        clicks = [
            make_event_row(1, "u", "i", received=datetime(2024, 3, day, hour))
            for hour in hours
        ]
        source = add_rows(tmp_path / source_name, "event_docs", clicks)
        return tuple(
            merge_daily_clicks(spark, source, str(tmp_path / "ratings")).first()[2:4]
        )

    assert merge_batch("first", 1, 9) == (1, 1)
    assert merge_batch("first", 1, 8, 9, 20, 21) == (5, 1)
    # A second source redelivers the 20:00 and 21:00 clicks, plus one new click.
    assert merge_batch("second", 1, 20, 21, 23) == (6, 1)
    corrupt_files(tmp_path / "second")
    assert merge_batch("second", 2, 9) == (7, 2)


def find_click_components(clicks):
    for nodes in find_connected_components(
        [(("user", user), ("item", item)) for user, item in clicks]
    ):
        users = [code for kind, code in nodes if kind == "user"]
        yield from (
            (*node, min(users), len(users), len(nodes) - len(users)) for node in nodes
        )


def test_connected_components_match_reference_traversal(spark, data_dir, pairs):
    expected = find_click_components(zip(pairs.user_code, pairs.item_code))
    assert_rows(queries.click_islands(spark, data_dir), expected)


def test_user_and_item_with_same_code_are_distinct_nodes(spark, tmp_path):
    clicks = [("a", "b"), ("b", "a"), ("", "a"), ("", "a")]
    add_clicks(tmp_path, [*clicks, (None, "a"), ("c", None)])
    assert_rows(
        queries.click_islands(spark, str(tmp_path)), find_click_components(clicks)
    )


def test_training_scores_all_pairs_except_cold_start(spark, data_dir, pairs):
    predictions = queries.recommender_training(spark, data_dir).toPandas()
    assert len(predictions.merge(pairs)) == len(predictions) == len(pairs)
    train = predictions[predictions.side == "train"]
    test = predictions[predictions.side == "test"].dropna()
    has_known_ids = predictions.user_id.isin(train.user_id) & predictions.item_id.isin(
        train.item_id
    )
    assert (np.isfinite(predictions.prediction) == has_known_ids).all()
    assert len(train) / len(predictions) == pytest.approx(0.8, abs=0.03)
    assert root_mean_square(train.rating - train.prediction) < train.rating.std(ddof=0)
    assert list(predictions.test_rmse.unique()) == [
        pytest.approx(root_mean_square(test.rating - test.prediction))
    ]


def test_holdout_pairs_do_not_leak_into_training(spark, tmp_path):
    def fit_predict():
        run = train_recommender(
            spark, source, str(tmp_path / "model"), AlsSettings(iterations=3)
        )
        return run, run.predictions.orderBy("user_id", "item_id").toPandas()

    source = add_clicks(tmp_path, [*GRID_CLICKS, (None, "i0"), ("u0", None)])
    run, before = fit_predict()
    assert_rows(
        run.audit,
        [(len(GRID_CLICKS) + 2, 1, 1, len(GRID_CLICKS), 8, 8, len(GRID_CLICKS))],
    )
    holdout = before[before.side == "test"]
    add_clicks(tmp_path, list(zip(holdout.user_code, holdout.item_code)) * 50)
    rerun, after = fit_predict()
    assert rerun.test_rmse > 40
    np.testing.assert_allclose(after.prediction, before.prediction, atol=1e-4)


def test_published_model_is_replaced_atomically_and_can_be_served(spark, tmp_path):
    source = add_clicks(tmp_path, GRID_CLICKS)
    model_dir = str(tmp_path / "model")
    model = retrain_recommender(spark, source, model_dir).recommender
    failing_df = model.goods_factors.withColumn(
        "item_id", raise_error("stopped").cast("bigint")
    )
    with pytest.raises(Exception, match="stopped"):
        replace(
            model, saved_users=model.saved_users.limit(1), goods_factors=failing_df
        ).publish(model_dir)
    assert Recommender.load(spark, model_dir).known_users().count() == 8

    retrain_recommender(
        spark, add_clicks(tmp_path, [("a new user", "a new item")]), model_dir
    )
    status_counts_df = (
        check_consistency(Recommender.load(spark, model_dir)).groupBy("status").count()
    )
    assert_rows(status_counts_df, [("ok", 18)])
    recommendations = serve_recommendations(spark, model_dir, str(tmp_path / "lists"))
    assert (
        recommendations.goods_for_users.count()
        == recommendations.users_for_goods.count()
        == 81
    )


def test_refresh_warm_starts_from_item_factors_and_keeps_inactive_entities(
    spark, tmp_path
):
    model_dir = tmp_path / "model"
    initial_item_factors = dict(
        zip("abcz", np.random.default_rng(1).integers(-64, 64, (4, 10)) / 64)
    )
    add_rows(model_dir, "saved_goods", enumerate(initial_item_factors))
    add_rows(
        model_dir, "goods_factors", enumerate(map(list, initial_item_factors.values()))
    )
    add_rows(model_dir, "saved_users", [(5, "old"), (7, "idle")])
    add_rows(model_dir, "user_factors", [(5, [1.0] * 10), (7, [2.0] * 10)])
    click_counts = {("old", "a"): 1, ("old", "b"): 3, ("new", "b"): 2, ("new", "c"): 1}
    source = add_clicks(tmp_path, [*Counter(click_counts).elements(), (None, "z")])

    prior_factors = {**initial_item_factors, "old": np.ones(10)}

    def solve_factors(axis, fixed_factors):
        factors = {}
        for key in {pair[axis] for pair in click_counts}:
            ratings = {
                pair[1 - axis]: count
                for pair, count in click_counts.items()
                if pair[axis] == key
            }
            design_matrix = np.array(
                [fixed_factors[other_key] for other_key in ratings]
            )
            prior_weight = (
                5 * sum(count**2 for count in ratings.values()) * (key in prior_factors)
            )
            factors[key] = np.linalg.solve(
                design_matrix.T @ design_matrix
                + (0.01 * len(ratings) + prior_weight) * np.eye(10),
                design_matrix.T @ list(ratings.values())
                + prior_weight * prior_factors.get(key, 0),
            )
        return factors

    user_factors = solve_factors(
        0, solve_factors(1, solve_factors(0, initial_item_factors))
    )
    model = refresh_recommender(
        spark, source, str(model_dir), str(model_dir), iterations=2
    ).recommender
    assert_rows(model.saved_users.drop("is_new"), [(5, "old"), (7, "idle"), (8, "new")])
    for factors_df, expected in (
        (
            model.known_users().select("user_code", "features"),
            {**user_factors, "idle": [2.0] * 10},
        ),
        (
            model.known_items().select("item_code", "features"),
            {**initial_item_factors, **solve_factors(1, user_factors)},
        ),
    ):
        actual = dict(factors_df.collect())
        assert actual.keys() == expected.keys()
        assert all(
            np.allclose(actual[code], expected[code], atol=1e-5) for code in actual
        )


def test_refreshed_model_covers_all_pairs_and_outperforms_mean_baseline(
    spark, data_dir, pairs
):
    factors = (
        queries.recommender_refresh(spark, data_dir)
        .toPandas()
        .set_index(["kind", "code"])
    )
    users = factors.loc["user"]
    items = factors.loc["item"]
    products = np.stack(users.features[pairs.user_code]) * np.stack(
        items.features[pairs.item_code]
    )
    assert root_mean_square(pairs.rating - products.sum(axis=1)) < pairs.rating.std(
        ddof=0
    )


def test_published_factors_outperform_mean_baseline(spark, data_dir, pairs):
    factors = (
        queries.retrain_and_publish(spark, data_dir)
        .toPandas()
        .set_index(["kind", "code"])
    )
    users = factors.loc["user"]
    items = factors.loc["item"]
    assert users.rating_count.to_dict() == pairs.user_code.value_counts().to_dict()
    assert items.rating_count.to_dict() == pairs.item_code.value_counts().to_dict()
    products = np.stack(users.features[pairs.user_code]) * np.stack(
        items.features[pairs.item_code]
    )
    assert root_mean_square(pairs.rating - products.sum(axis=1)) < pairs.rating.std(
        ddof=0
    )


def test_implicit_als_recalls_clicks_at_least_as_well_as_popularity(
    spark, data_dir, pairs
):
    recommendations = (
        queries.implicit_recommender(spark, data_dir).toPandas().sort_values("rank")
    )
    by_user = recommendations.groupby("user_code")
    assert (
        set(by_user.groups) == set(pairs.user_code)
        and (by_user.item_code.nunique() == 10).all()
    )
    assert by_user.score.is_monotonic_decreasing.all()
    merged = recommendations.merge(pairs, "left")
    assert (merged.own_clicks == merged.rating.fillna(0)).all()
    assert (
        recommendations.own_clicks > 0
    ).sum() >= pairs.item_code.value_counts().head(10).sum()


def test_neighbors_ignore_null_codes_and_duplicate_clicks_but_keep_empty_codes(
    spark, tmp_path
):
    # The clicks are synthetic test data.
    clicks = [
        ("", "a"),
        ("", ""),
        ("u", "a"),
        ("u", None),
        (None, "a"),
        (None, "b"),
        ("v", "b"),
    ]
    add_clicks(tmp_path, clicks * 2)
    neighbors_df = queries.coclick_neighbors(spark, str(tmp_path))
    assert_rows(neighbors_df, [("", 1, "a", 1, 0.5**0.5), ("a", 1, "", 1, 0.5**0.5)])
