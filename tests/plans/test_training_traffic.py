"""Check that all vectors collected to the driver in a training run fit the broadcast size limit."""

from datetime import timedelta

import pytest

from clickmill.plans.goods import queries as goods
from clickmill.plans.movies import queries as movies
from clickmill.plans.serving import queries as serving
from clickmill.session import BROADCAST_BYTES_KEY, session_settings
from tests.support import NOON, add_lines, add_rows, make_event_row

USERS, ITEMS, CLICKS_PER_USER = 300, 16, 4

# Broadcast size limit in bytes, large enough for two copies of all user vectors.
LIMIT = 64_000


@pytest.fixture
def shop(spark, tmp_path):
    """Write synthetic clicks, with each user's latest click in the final week."""
    clicks = [(user, step) for user in range(USERS) for step in range(CLICKS_PER_USER)]
    events = [
        make_event_row(
            i,
            f"u{user}",
            f"g{(user + step) % ITEMS}",
            received=NOON + timedelta(8 * step),
        )
        for i, (user, step) in enumerate(clicks)
    ]
    add_rows(tmp_path, "event_docs", events)
    with session_settings(spark, {BROADCAST_BYTES_KEY: LIMIT}):
        yield str(tmp_path)


def test_backtest_stays_within_broadcast_limit(spark, shop, collected_vectors):
    methods = goods.recommender_backtest(spark, shop).collect()
    assert [method.user_count for method in methods] == [USERS] * 4
    assert sum(collected_vectors) <= LIMIT


def test_implicit_recommender_stays_within_broadcast_limit(
    spark, shop, collected_vectors
):
    assert goods.implicit_recommender(spark, shop).count() == 10 * USERS
    assert sum(collected_vectors) <= LIMIT


def test_retraining_stays_within_broadcast_limit(spark, shop, collected_vectors):
    assert goods.retrain_and_publish(spark, shop).count() == USERS + ITEMS
    assert sum(collected_vectors) <= LIMIT


def test_training_with_holdout_stays_within_broadcast_limit(
    spark, shop, collected_vectors
):
    assert goods.recommender_training(spark, shop).count() == CLICKS_PER_USER * USERS
    assert sum(collected_vectors) <= LIMIT


def test_movie_parameter_search_stays_within_broadcast_limit(
    spark, shop, collected_vectors
):
    # Synthetic ratings.
    lines = [
        f"{user}::{(user + step) % ITEMS}::{1 + user * step % 5}.0::{step}"
        for user in range(USERS)
        for step in range(CLICKS_PER_USER)
    ]
    add_lines(shop, "rating_lines", lines)
    trials = movies.parameter_search(spark, shop).collect()
    assert [trial.scored_rows for trial in trials] == [USERS] * 6
    assert sum(collected_vectors) <= LIMIT


@pytest.fixture
def shop_with_model(shop):
    """Add a synthetic saved recommender covering every user and item."""
    for id_table, factor_table, prefix, count in (
        ("saved_users", "user_factors", "u", USERS),
        ("saved_goods", "goods_factors", "g", ITEMS),
    ):
        add_rows(shop, id_table, [(key, f"{prefix}{key}") for key in range(count)])
        add_rows(
            shop,
            factor_table,
            [(key, [(1 + key % 7) / 8] * 10) for key in range(count)],
        )
    return shop


def test_list_changes_stays_within_broadcast_limit(
    spark, shop_with_model, collected_vectors
):
    assert (
        serving.list_changes(spark, shop_with_model).where("status = 'served'").count()
        == USERS
    )
    assert sum(collected_vectors) <= LIMIT


def test_refresh_stays_within_broadcast_limit(
    spark, shop_with_model, collected_vectors
):
    assert goods.recommender_refresh(spark, shop_with_model).count() == USERS + ITEMS
    assert sum(collected_vectors) <= LIMIT
