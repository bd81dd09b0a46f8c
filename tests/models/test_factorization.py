import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import isnull

from clickmill.models.factorization import AlsSettings, WarmStartFactors, fit_factors
from clickmill.models.recommender import Recommender
from clickmill.operators.paired_regression import GroupedObservations
from clickmill.operators.sizing import measure
from clickmill.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, session_settings
from clickmill.sources.tables import create_local_dataframe
from tests.support import assert_rows, fit_ridge_regression

SCHEMA = "user_id bigint, item_id bigint, rating float"
PLAN_CONFIGS = {
    "broadcast": {},
    "routed": {TASK_ROWS_KEY: 1000, BROADCAST_BYTES_KEY: 0},
}


@pytest.fixture(params=PLAN_CONFIGS)
def each_plan(spark, request):
    with session_settings(spark, PLAN_CONFIGS[request.param]):
        yield


def make_random_ratings(first_user=0):
    rng = np.random.default_rng(1)
    pairs = np.argwhere(rng.random((30, 12)) < 0.5).tolist()
    return [
        (first_user + user, item, float(rng.integers(1, 6))) for user, item in pairs
    ]


def vectors_of(table):
    return {key: np.array(features) for key, features in table.frame.collect()}


@pytest.mark.usefixtures("each_plan")
def test_explicit_factors_match_ridge_regression(spark):
    """The last-updated factors are optimal given the other side's, counting duplicate ratings."""
    rows = make_random_ratings() + [(0, 0, 5.0)] * 20
    model = fit_factors(
        create_local_dataframe(spark, rows, SCHEMA), AlsSettings(iterations=2, rank=3)
    )
    factors = vectors_of(model.users), vectors_of(model.items)

    def is_optimal(side, key):
        key_ratings = [row for row in rows if row[side] == key]
        fixed_factors = [factors[1 - side][row[1 - side]] for row in key_ratings]
        return np.allclose(
            factors[side][key],
            fit_ridge_regression(fixed_factors, [row[2] for row in key_ratings], 0.01),
            atol=1e-4,
        )

    assert any(all(is_optimal(side, key) for key in factors[side]) for side in (0, 1))


@pytest.mark.usefixtures("each_plan")
def test_implicit_feedback_counts_unrated_pairs_as_zero(spark):
    rows = make_random_ratings()
    settings = AlsSettings(iterations=2, rank=3, implicit=True)
    model = fit_factors(create_local_dataframe(spark, rows, SCHEMA), settings)
    user_factors, item_factors = (
        np.array([factors[key] for key in sorted(factors)])
        for factors in (vectors_of(model.users), vectors_of(model.items))
    )
    counts = np.zeros((len(user_factors), len(item_factors)))
    for user, item, rating in rows:
        counts[user, item] = rating
    weighted_errors = (1 + counts) * (user_factors @ item_factors.T - (counts > 0))
    user_gradient = (
        weighted_errors @ item_factors
        + 0.01 * (counts > 0).sum(axis=1)[:, None] * user_factors
    )
    item_gradient = (
        weighted_errors.T @ user_factors
        + 0.01 * (counts > 0).sum(axis=0)[:, None] * item_factors
    )
    assert min(np.abs(user_gradient).max(), np.abs(item_gradient).max()) < 1e-3


def test_same_seed_gives_same_model_across_size_limits_and_partitioning(spark):
    hot_user_rows = [(0, item, 4.0) for item in range(100, 200)]
    ratings_df = create_local_dataframe(
        spark, make_random_ratings() + hot_user_rows, SCHEMA
    )

    def fit_and_predict(settings, seed=1):
        with session_settings(spark, settings):
            model = fit_factors(
                ratings_df, AlsSettings(iterations=2, rank=3, seed=seed)
            )
        return (
            model.predict(ratings_df)
            .orderBy("user_id", "item_id")
            .toPandas()
            .prediction
        )

    expected = fit_and_predict({})
    for settings in (
        {TASK_ROWS_KEY: 5},
        {
            BROADCAST_BYTES_KEY: 3000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
        {
            TASK_ROWS_KEY: 1000,
            BROADCAST_BYTES_KEY: 0,
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        np.testing.assert_allclose(fit_and_predict(settings), expected, atol=1e-5)
    assert not np.allclose(fit_and_predict({}, seed=2), expected, atol=1e-2)


@pytest.mark.parametrize(
    "implicit, anchored", [(False, False), (True, False), (False, True)]
)
def test_many_users_with_few_items_fit_same_model_without_collecting_to_driver(
    spark, collected_vectors, implicit, anchored
):
    ratings_df = spark.range(2400).selectExpr(
        "id % 600 - 9 AS user_id",
        "pmod(xxhash64(id), 9) AS item_id",
        "1F + id % 7 AS rating",
    )
    factors_df = spark.range(-2, 6).selectExpr(
        "id", "array(float(id / 9), 0.5F, -0.25F) AS features"
    )
    warm_start = WarmStartFactors(
        factors_df.toDF("user_id", "features"),
        factors_df.toDF("item_id", "features"),
        5.0,
    )
    settings = AlsSettings(iterations=3, rank=3, implicit=implicit)
    with session_settings(spark, {BROADCAST_BYTES_KEY: 40_000, TASK_ROWS_KEY: 1000}):
        model = fit_factors(ratings_df, settings, warm_start if anchored else None)
    assert collected_vectors == []

    reference_model = fit_factors(
        ratings_df, settings, warm_start if anchored else None
    )
    for factor_tables in (
        (model.users, reference_model.users),
        (model.items, reference_model.items),
    ):
        actual, expected = map(vectors_of, factor_tables)
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            [actual[key] for key in expected], [*expected.values()], atol=1e-5
        )


@pytest.mark.parametrize(
    "key, other", [("if(id < 600, 0, id)", "id % 9"), ("id % 600", "id")]
)
def test_grouping_is_skipped_for_hot_users_or_unshared_items(spark, key, other):
    pairs = measure(spark.range(2400).selectExpr(f"{key} AS key", f"{other} AS other"))
    with session_settings(spark, {TASK_ROWS_KEY: 2000}):
        assert GroupedObservations.of(pairs) is None


def test_supports_ids_larger_than_32_bits(spark):
    ratings_df = create_local_dataframe(
        spark, make_random_ratings(first_user=2**40), SCHEMA
    )
    assert fit_factors(ratings_df, AlsSettings(iterations=2)).rmse(ratings_df) < 0.5


def test_supports_large_block_counts(spark):
    ratings_df = spark.range(2000).selectExpr(
        "id AS user_id", "id AS item_id", "3.0F AS rating"
    )
    with session_settings(spark, {TASK_ROWS_KEY: 200, BROADCAST_BYTES_KEY: 0}):
        assert fit_factors(ratings_df, AlsSettings(iterations=1)).rmse(ratings_df) < 0.1


def test_cold_start_predictions_are_null_or_dropped(spark):
    model = fit_factors(
        create_local_dataframe(spark, make_random_ratings(), SCHEMA),
        AlsSettings(iterations=1),
    )
    pairs_df = create_local_dataframe(
        spark, [(0, 0, 1.0), (99, 0, 1.0), (0, 99, 1.0)], SCHEMA
    )
    assert_rows(
        model.predict(pairs_df).select(isnull("prediction")),
        [(False,), (True,), (True,)],
    )
    assert model.predict(pairs_df, drop_unknown=True).count() == 1
    assert model.rmse(pairs_df.where("user_id = 99")) is None


def test_loaded_mllib_model_matches_mllib_recommendations(spark, tmp_path):
    als = ALS(userCol="user_id", itemCol="item_id", rank=4, maxIter=2, seed=1)
    mllib_model = als.fit(create_local_dataframe(spark, make_random_ratings(), SCHEMA))
    mllib_model.save(str(tmp_path / "model"))
    for entity in ("user", "item"):
        id_mapping_df = create_local_dataframe(
            spark, [("first", 0.0)], f"{entity}Code string, {entity}Id double"
        )
        id_mapping_df.write.parquet(str(tmp_path / f"{entity}s.parquet"))

    recommender = Recommender.load(spark, str(tmp_path))
    recommender.publish(str(tmp_path / "copy"))
    assert Recommender.load(spark, str(tmp_path / "copy")).user_vectors().count() == 30
    assert_rows(recommender.known_users().drop("features"), [(0, "first")])
    model = recommender.factor_model()
    for actual_df, mllib_recs_df in (
        (model.top_items(3), mllib_model.recommendForAllUsers(3)),
        (model.top_users(3), mllib_model.recommendForAllItems(3)),
    ):
        expected = [
            (key, rank, rec[0])
            for key, recs in mllib_recs_df.collect()
            for rank, rec in enumerate(recs, 1)
        ]
        assert_rows(actual_df.drop("score"), expected)
