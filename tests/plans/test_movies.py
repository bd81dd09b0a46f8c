import math

import numpy as np
import pytest

from clickmill.plans.movies import loading, queries, sql, training
from clickmill.plans.movies.ratings import TrainTestSplit
from clickmill.sources.tables import create_local_dataframe, table_path
from tests.support import (
    add_lines,
    assert_rows,
    fit_ridge_regression,
    root_mean_square,
    run_sql,
    corrupt_files,
    write_text,
)

# Synthetic malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "": "field_count",
    "1::2::3": "field_count",
    "1::2::3::4::": "field_count",
    " 1::2::3::4": "user",
    "2147483648::x::3::4": "user",
    "1:::2::3::4": "movie",
    "1::2::NaN::4": "rating",
    f"1::2::{'9' * 39}::4": "rating",
    "1::2::3::": "seconds",
    "1::2::3::9223372036854775808": "seconds",
}


@pytest.fixture(scope="module")
def ratings(data_dir):
    return run_sql(sql.PARSED_RATINGS, data_dir).to_pandas().astype({"rating": float})


def test_malformed_lines_are_quarantined_with_first_validation_error(spark, tmp_path):
    source = write_text(tmp_path / "in", "a.txt", [*BAD_LINES, "-1::+02::-7.25::-4"])
    rejected_df = loading.quarantine_bad_lines(spark, source, str(tmp_path / "out"))
    assert_rows(rejected_df.select("line", "reason"), BAD_LINES.items())


def test_file_is_loaded_once_and_only_if_all_lines_are_valid(spark, tmp_path):
    def load():
        report_df = loading.load_flawless_files(spark, str(tmp_path / "in"), target)
        return report_df.select("file_name", "status", "loaded_rows")

    target = str(tmp_path / "out")
    write_text(tmp_path / "in", "a.txt", ["1::1::1::1", "1::1::1::1"])
    write_text(tmp_path / "in", "b.txt", ["2::2::2::2", ""])
    for _ in range(2):
        assert_rows(load(), [("a.txt", "loaded", 2), ("b.txt", "failed", 0)])
    write_text(tmp_path / "in", "b.txt", ["2::2::2::2"])
    assert_rows(load(), [("a.txt", "loaded", 2), ("b.txt", "loaded", 1)])
    assert_rows(
        loading.read_loaded_ratings(spark, target).select("user_id"), [(1,), (1,), (2,)]
    )


def test_late_arriving_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    def merge_file(file_name, lines):
        source = write_text(tmp_path / "in", file_name, lines)
        return loading.merge_latest_ratings(spark, source, str(tmp_path / "out")).drop(
            "line_id"
        )

    initial_lines = ["1::1::1::50", "1::1::2::50", "1::2::3::50"]
    assert_rows(merge_file("b.txt", initial_lines), [(1, 1, 2.0, 50), (1, 2, 3.0, 50)])
    for _ in range(2):
        merged_df = merge_file("a.txt", ["1::1::5::49", "1::2::4::51", "2::1::1::1"])
        assert_rows(merged_df, [(1, 1, 2.0, 50), (1, 2, 4.0, 51), (2, 1, 1.0, 1)])


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_merge_breaks_ties_by_file_name_and_line_and_reads_files_once(
    spark, tmp_path, order
):
    files = {
        "a": ["2::2::2::2", "2::2::2::2", "1::1::5::50"],
        "b": ["1::1::4::50", "1::1::1::50"],
    }
    for file_name in order:
        corrupt_files(tmp_path / "in")
        source = write_text(tmp_path / "in", file_name, files[file_name])
        merged_df = loading.merge_latest_ratings(spark, source, str(tmp_path / "out"))
    assert_rows(merged_df, [(1, 1, 1.0, 50, 2), (2, 2, 2.0, 2, 2)])


def test_holdout_ratings_do_not_leak_into_training(spark, tmp_path):
    def fit_predict(run_name, outlier_ids):
        rating_values = [50 if i in outlier_ids else 1 + i % 4 for i in range(90)]
        lines = [
            f"{i // 9}::{i % 9}::{rating}::1" for i, rating in enumerate(rating_values)
        ]
        source = add_lines(tmp_path / run_name, "rating_lines", lines)
        run = training.recommend_movies(spark, source, str(tmp_path / "out"))
        return run.test_rmse, run.predictions.orderBy("line_id").toPandas()

    _, before = fit_predict("before", set())
    test_rmse, after = fit_predict("after", set(before[before.side == "test"].line_id))
    assert test_rmse > 40
    np.testing.assert_allclose(after.prediction, before.prediction, atol=1e-5)


def test_holdout_ratings_do_not_leak_into_grid_search_training(spark):
    schema = "user_id int, movie_id int, rating float"
    train_df = create_local_dataframe(
        spark, [(i // 9, i % 9, 1.0 + i % 4) for i in range(90)], schema
    )
    splits = (
        TrainTestSplit(
            train_df, create_local_dataframe(spark, [(0, 0, rating)], schema)
        )
        for rating in (1.0, 50.0)
    )
    baseline, outlier = (
        training.grid_search_als(split, [2], [0.1]).first() for split in splits
    )
    assert (
        outlier.train_rmse == pytest.approx(baseline.train_rmse)
        and outlier.test_rmse > 40
    )


def test_random_split_assigns_each_rating_exactly_once(spark, data_dir, ratings):
    rows = queries.random_split(spark, data_dir).toPandas()
    assert sorted(rows.line_id) == sorted(ratings.line_id)
    for group in (rows, *(group for _, group in rows.groupby("rating"))):
        assert abs((group.side == "train").sum() - 0.8 * len(group)) <= 2 * math.sqrt(
            len(group)
        )


def test_biases_match_reference_alternating_updates(spark, data_dir, ratings):
    residual = ratings.rating - ratings.rating.mean()
    other_bias = 0.0
    expected = {}
    for kind in ("movie", "user") * 5:
        groups = (residual - other_bias).groupby(ratings[f"{kind}_id"])
        sizes = groups.size()
        bias = groups.sum() / (sizes + 10)
        other_bias = ratings[f"{kind}_id"].map(bias)
        expected[kind] = [
            (kind, key, int(sizes[key]), value) for key, value in bias.items()
        ]
    assert_rows(
        queries.bias_model(spark, data_dir), expected["movie"] + expected["user"]
    )


def test_als_with_fixed_initialization_matches_reference(
    spark, data_dir, ratings, tmp_path
):
    def solve_factors(id_col, fixed_id_col, fixed_factors):
        groups = ratings.groupby(id_col)
        return {
            k: fit_ridge_regression(
                [fixed_factors[i] for i in g[fixed_id_col]], g.rating, 0.01
            )
            for k, g in groups
        }

    movie_factors = {
        m: (1 + m * np.arange(1, 11) ** 2 % 101) / 101
        for m in ratings.movie_id.tolist()
    }
    expected_errors = []
    for iteration in range(1, 6):
        user_factors = solve_factors("user_id", "movie_id", movie_factors)
        movie_factors = solve_factors("movie_id", "user_id", user_factors)
        scores = [
            user_factors[u] @ movie_factors[m]
            for u, m in zip(ratings.user_id, ratings.movie_id)
        ]
        expected_errors.append(
            (iteration, len(ratings), root_mean_square(ratings.rating - scores))
        )

    run = training.train_from_fixed_start(
        spark, table_path(data_dir, "rating_lines"), str(tmp_path)
    )
    assert_rows(run.errors, expected_errors)
    for factors_df, expected in (
        (run.user_vectors, user_factors),
        (run.movie_vectors, movie_factors),
    ):
        actual = dict(factors_df.collect())
        assert actual.keys() == expected.keys()
        assert all(
            np.allclose(actual[key], expected[key], atol=1e-6) for key in expected
        )


def test_recommender_outperforms_mean_baseline_on_train_and_test(
    spark, data_dir, ratings
):
    predictions = queries.recommender(spark, data_dir).toPandas()
    assert sorted(predictions.line_id) == sorted(ratings.line_id)
    train = predictions[predictions.side == "train"]
    test = predictions[predictions.side == "test"].dropna()
    has_known_ids = predictions.user_id.isin(train.user_id) & predictions.movie_id.isin(
        train.movie_id
    )
    assert (np.isfinite(predictions.prediction) == has_known_ids).all()
    for split in (train, test):
        rmse = root_mean_square(split.rating - split.prediction)
        assert rmse < root_mean_square(split.rating - train.rating.mean())
    assert list(predictions.test_rmse.unique()) == [pytest.approx(rmse)]


def test_recommender_job_publishes_rejected_lines_and_all_recommendations(
    spark, tmp_path
):
    lines = [
        f"{user}::{movie}::{1 + user * movie % 5}::1"
        for user in range(14)
        for movie in range(12)
    ]
    source = write_text(tmp_path / "in", "a.txt", [*lines, *BAD_LINES])
    run = training.recommend_movies(spark, source, str(tmp_path / "out"))
    assert_rows(run.rejected_lines.select("line", "reason"), BAD_LINES.items())
    assert run.predictions.count() == len(lines)
    assert (run.movies_for_users.count(), run.users_for_movies.count()) == (140, 120)
    for preview_df, expected_df in (
        (run.movies_for_preview_users, run.movies_for_users.where("user_id < 3")),
        (run.users_for_preview_movies, run.users_for_movies.where("movie_id < 3")),
    ):
        assert_rows(preview_df, map(tuple, expected_df.collect()))


def test_exported_recommendations_are_consistent_with_exported_factors(
    spark, data_dir, ratings
):
    exported_df = queries.factors_and_top_lists(spark, data_dir)
    rows = exported_df.toPandas().set_index(["kind", "entity_id"])
    for kind, candidate_kind in (("user", "movie"), ("movie", "user")):
        entities, candidates = rows.loc[kind], rows.loc[candidate_kind]
        assert (
            entities.rating_count.to_dict()
            == ratings[f"{kind}_id"].value_counts().to_dict()
        )
        scores = (
            np.stack(entities.features).astype(float) @ np.stack(candidates.features).T
        )
        np.testing.assert_allclose(
            np.stack(entities.top_scores), -np.sort(-scores)[:, :10]
        )
        top_indices = np.stack(
            [candidates.index.get_indexer(ids) for ids in entities.top_ids]
        )
        np.testing.assert_allclose(
            np.stack(entities.top_scores), np.take_along_axis(scores, top_indices, 1)
        )


def test_parameter_search_selects_lowest_holdout_rmse(spark, data_dir, ratings):
    results = (
        queries.parameter_search(spark, data_dir).toPandas().sort_values("setting_no")
    )
    test = ratings.sort_values(["rated_seconds", "line_id"]).groupby("user_id").tail(1)
    train = ratings.drop(test.index)
    scored_count = (
        test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)
    ).sum()
    assert list(results.factor_count) == [5] * 3 + [10] * 3
    assert (results.train_rows == len(train)).all() and (
        results.scored_rows == scored_count
    ).all()
    assert list(results[results.chosen].test_rmse) == [results.test_rmse.min()]
    for _, trials in results.groupby("factor_count"):
        low_reg_rmse, _, high_reg_rmse = trials.train_rmse
        assert low_reg_rmse < min(high_reg_rmse, train.rating.std(ddof=0))
