"""Check that training avoids repeated large broadcasts, as each is collected on the driver."""

import io
import re
from contextlib import redirect_stdout

import pytest

from clickmill.models.factorization import AlsSettings, fit_factors
from clickmill.plans.goods import queries as goods
from clickmill.plans.goods import training
from clickmill.plans.serving import queries as serving
from clickmill.session import BROADCAST_BYTES_KEY, session_settings
from tests.support import add_rows, make_event_row

# Synthetic clicks with as many items as users, so that few users share an item.
IDS = range(300)
PAIRS = [(user, (user + offset) % len(IDS)) for user in IDS for offset in range(3)]


@pytest.fixture(autouse=True)
def room_for_one_model(spark):
    """Set a size limit that allows broadcasting the vectors once, but not on every iteration."""
    with session_settings(spark, {BROADCAST_BYTES_KEY: 64_000}):
        yield


@pytest.fixture
def stored(spark, monkeypatch):
    """Capture every checkpointed DataFrame."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


def get_broadcast_columns(dfs):
    """Return the names of all columns broadcast in the DataFrames' physical plans."""
    assert dfs
    with redirect_stdout(io.StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    inputs = re.findall(r"BroadcastExchange\nInput .*", plans.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_implicit_als_with_many_items_does_not_broadcast(spark, stored):
    ratings = spark.range(900).selectExpr(
        "id div 3 AS user_id", "(id div 3 + id % 3) % 300 AS item_id", "1 AS rating"
    )
    model = fit_factors(ratings, AlsSettings(iterations=2, implicit=True))
    assert model.users.rows == model.items.rows == 300
    assert get_broadcast_columns(stored) == set()


@pytest.fixture
def clicks(tmp_path):
    events = [
        make_event_row(i, f"u{user}", f"g{item}")
        for i, (user, item) in enumerate(PAIRS)
    ]
    return add_rows(tmp_path, "event_docs", events)


def test_retraining_with_many_items_broadcasts_only_id_tables(
    spark, clicks, tmp_path, stored
):
    run = training.retrain_recommender(
        spark, clicks, str(tmp_path / "model"), AlsSettings(2)
    )
    assert run.recommender.known_users().count() == len(IDS)
    assert get_broadcast_columns(stored) == {
        "user_id",
        "user_code",
        "item_id",
        "item_code",
    }


def test_reading_predictions_does_not_rebroadcast_model(spark, clicks, tmp_path):
    run = training.train_recommender(
        spark, clicks, str(tmp_path / "model"), AlsSettings(1)
    )
    rows = run.predictions.collect()
    scored = [row for row in rows if row.side == "test" and row.prediction is not None]
    squared_errors = [(row.rating - row.prediction) ** 2 for row in scored]
    assert len(rows) == len(PAIRS)
    assert run.test_rmse == pytest.approx(
        (sum(squared_errors) / len(squared_errors)) ** 0.5
    )
    assert get_broadcast_columns([run.predictions]) == set()


@pytest.fixture
def shop(clicks, tmp_path):
    """Return a directory with the clicks and a synthetic model covering every user and item."""
    for id_table, factor_table, prefix in (
        ("saved_users", "user_factors", "u"),
        ("saved_goods", "goods_factors", "g"),
    ):
        add_rows(tmp_path, id_table, [(key, f"{prefix}{key}") for key in IDS])
        add_rows(
            tmp_path, factor_table, [(key, [(1 + key % 7) / 8] * 10) for key in IDS]
        )
    return str(tmp_path)


def test_list_changes_does_not_broadcast_anchor_vectors(spark, shop, stored):
    assert serving.list_changes(spark, shop).where("status = 'served'").count() == len(
        IDS
    )
    assert not get_broadcast_columns(stored) & {"anchor", "pull"}


def test_refresh_does_not_broadcast_vectors(spark, shop, stored):
    assert goods.recommender_refresh(spark, shop).count() == 2 * len(IDS)
    assert not get_broadcast_columns(stored) & {"anchor", "features", "blocks"}
