import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from clickmill.plans.serving import queries, sql
from clickmill.plans.serving.export import export_to_mllib
from clickmill.plans.serving.monitoring import compare_versions, monitor_recommender
from clickmill.plans.serving.reranking import rerank_goods
from clickmill.sources.tables import table_path
from tests.support import (
    add_rows,
    assert_rows,
    assert_same_rows,
    make_event_row,
    mean_log_loss,
    fit_ridge_regression,
    run_sql,
)
from tests.test_queries_match_sql import QUERIES_WITH_SQL, query_name

SERVING_QUERIES = [
    query for query in QUERIES_WITH_SQL if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write edge cases: ties, invalid vectors, unmatched IDs and a user who clicked most items."""
    folder = tmp_path_factory.mktemp("odd-model")
    rng = np.random.default_rng(1)
    invalid = [
        [0.0] * 10,
        [1.0] * 9,
        [1.0] * 11,
        [math.nan] * 10,
        [math.inf] * 10,
        [None] * 10,
        [],
    ]
    for id_table, factor_table, prefix in (
        ("saved_users", "user_factors", "u"),
        ("saved_goods", "goods_factors", "i"),
    ):
        vectors = invalid + (rng.integers(-64, 64, (9, 10)) / 64).tolist() * 2
        add_rows(
            folder,
            factor_table,
            [(i * 2**32, vector) for i, vector in enumerate(vectors)],
        )
        add_rows(
            folder,
            id_table,
            [(i * 2**32, f"{prefix}{i}") for i in range(28) if i % 10 != 9],
        )
    clicks = [(f"u{user}", f"i{item}") for user, item in rng.integers(0, 32, (300, 2))]
    clicks += [
        (user, f"i{item}") for user in ("u8", "crawler") for item in range(10, 2500)
    ]
    clicks += [("", f"z{item}") for item in range(4)] + [(None, "i8"), ("u7", None)]
    videos = [(f"u{i}", f"i{i}", "ugc_video") for i in range(0, 40, 2)]
    videos += [(None, None, "ugc_video")]
    add_rows(
        folder,
        "event_docs",
        [make_event_row(i, *row) for i, row in enumerate(clicks + videos * 2)],
    )
    return str(folder)


@pytest.mark.parametrize("query", SERVING_QUERIES, ids=query_name)
def test_query_matches_sql_on_edge_case_model(spark, odd_dir, query):
    assert_same_rows(query(spark, odd_dir), run_sql(QUERIES_WITH_SQL[query], odd_dir))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_fold_in_user_factors_match_ridge_regression(spark, request, folder):
    folder = request.getfixturevalue(folder)
    user_ratings = run_sql(
        f"WITH {sql.SCORES_CTE}, {sql.CLICKS_CTE} SELECT user_code, list(v) AS v, list(rating) AS r "
        "FROM pairs JOIN items USING (item_code) ANTI JOIN users USING (user_code) GROUP BY ALL",
        folder,
    )
    expected = [
        (user["user_code"], i, weight, len(user["r"]))
        for user in user_ratings.to_pylist()
        for i, weight in enumerate(
            fit_ridge_regression(user["v"], user["r"], 0.01).tolist()
        )
    ]
    assert expected
    assert_rows(queries.fold_in_users(spark, folder), expected)


def test_approximate_top_k_has_high_recall(spark, data_dir):
    cutoff_sql = f"WITH {sql.SCORES_CTE} SELECT user_id, score AS tenth FROM goods_lists WHERE rank = 10"
    cutoffs = run_sql(cutoff_sql, data_dir).to_pandas()
    rows = queries.approx_top_goods(spark, data_dir).toPandas().merge(cutoffs)
    assert (
        len(rows.drop_duplicates(["user_id", "item_id"]))
        == len(rows)
        == 10 * len(cutoffs)
    )
    assert (rows.score >= rows.tenth).mean() >= 0.9


def compute_expected_recommendations(folder):
    def fetch_rows(statement):
        return run_sql(
            f"WITH {sql.SCORES_CTE}, {sql.CLICKS_CTE} {statement}", folder
        ).to_pylist()

    user_factors = {row["user_code"]: row["u"] for row in fetch_rows("FROM users")}
    mapped_items = fetch_rows("FROM items WHERE item_code IS NOT NULL ORDER BY item_id")
    item_factors = {row["item_code"]: np.array(row["v"]) for row in mapped_items}
    popular = fetch_rows(
        "SELECT item_code FROM pairs GROUP BY ALL ORDER BY count(*) DESC, item_code"
    )
    ratings_by_user = {
        row["login_user_id"]: {} for row in fetch_rows("FROM event_docs")
    }
    for pair in fetch_rows("FROM pairs"):
        ratings_by_user[pair["user_code"]][pair["item_code"]] = pair["rating"]
    for user in ratings_by_user.keys() - {None}:
        ratings = ratings_by_user[user]
        known_items = [item for item in ratings if item in item_factors]
        if user in user_factors or known_items:
            basis = "saved" if user in user_factors else "folded_in"
            vector = user_factors.get(user) or fit_ridge_regression(
                *zip(*((item_factors[i], ratings[i]) for i in known_items)), 0.01
            )
            scores = [
                (item, float(item_factors[item] @ vector)) for item in item_factors
            ]
            candidates = sorted(scores, key=lambda candidate: -candidate[1])
        else:
            basis, candidates = "popular", [(row["item_code"], None) for row in popular]
        unseen = [candidate for candidate in candidates if candidate[0] not in ratings]
        yield from (
            (user, basis, rank, *candidate)
            for rank, candidate in enumerate(unseen[:10], 1)
        )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_active_user_recommendations_fall_back_to_fold_in_then_popularity(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    expected = list(compute_expected_recommendations(folder))
    assert {row[1] for row in expected} == {"saved", "folded_in", "popular"}
    assert_rows(queries.goods_for_active_users(spark, folder), expected)


def test_exported_mllib_model_matches_library_scores(spark, odd_dir, tmp_path):
    export_dir = export_to_mllib(spark, odd_dir, str(tmp_path))
    scores = queries.score_pairs(spark, odd_dir).select(
        "user_code", "item_code", "score"
    )
    pairs = (
        scores.toDF("userCode", "itemCode", "score")
        .join(spark.read.parquet(f"{export_dir}/users.parquet"), "userCode")
        .join(spark.read.parquet(f"{export_dir}/items.parquet"), "itemCode")
    )
    rows = ALSModel.load(f"{export_dir}/model").transform(pairs).toPandas()
    assert len(rows) == scores.count() > 0
    np.testing.assert_allclose(rows.prediction, rows.score, atol=1e-5)


def test_monitoring_job_publishes_all_metrics(spark, odd_dir, tmp_path):
    report = monitor_recommender(
        spark, table_path(odd_dir, "event_docs"), odd_dir, str(tmp_path)
    )
    invalid_ids_sql = f"FROM ({sql.ID_STATUSES}) WHERE status <> 'ok'"
    statements = (
        invalid_ids_sql,
        sql.DAILY_RMSE,
        sql.RANKING_QUALITY,
        sql.GOODS_EXPOSURE,
    )
    for table, statement in zip(report, statements, strict=True):
        assert_same_rows(table, run_sql(statement, odd_dir))


def test_compare_versions_joins_on_code_instead_of_id(spark, tmp_path):
    def save_model(name, users, items):
        for id_table, factor_table, entries in (
            ("saved_users", "user_factors", users),
            ("saved_goods", "goods_factors", items),
        ):
            add_rows(
                tmp_path / name, id_table, [row for row in enumerate(entries) if row[1]]
            )
            add_rows(
                tmp_path / name,
                factor_table,
                enumerate([x] * 10 for x in entries.values()),
            )
        return str(tmp_path / name)

    old = save_model(
        "old", {"fan": 1, "critic": -1, "left": 1}, {"a": 3, "b": 2, "c": 1, None: 0}
    )
    new = save_model(
        "new", {"came": 1, "critic": -1, "fan": 1}, {None: 0, "d": 1, "a": 2, "b": 3}
    )
    unchanged = compare_versions(spark, old, old).select(
        "lost_items", "kept_share", "old_uncoded"
    )
    assert_rows(unchanged, [(0, 1.0, 1)] * 3)
    changes = compare_versions(spark, old, new, limit=2)
    assert_rows(
        changes.select(changes.columns[:5]),
        [
            ("fan", "served", 2, "a", "b"),
            ("critic", "served", 0, None, None),
            ("left", "lost", None, "a", None),
            ("came", "gained", None, None, "b"),
        ],
    )


def test_refresh_adds_new_users_and_retains_existing_users(spark, odd_dir):
    statuses = run_sql(
        f"WITH {sql.SCORES_CTE}, {sql.CLICKS_CTE} "
        "SELECT user_code, 'served' AS status FROM users WHERE user_code IS NOT NULL "
        "UNION SELECT user_code, 'gained' FROM pairs ANTI JOIN users USING (user_code)",
        odd_dir,
    )
    assert_same_rows(
        queries.list_changes(spark, odd_dir).select("user_code", "status"), statuses
    )


def test_refresh_retains_most_recommendations_for_users_with_at_most_one_click(
    spark, data_dir
):
    clicks_sql = f"WITH {sql.CLICKS_CTE} SELECT user_code, count(*) AS clicks FROM clicks GROUP BY ALL"
    changes = (
        queries.list_changes(spark, data_dir).where("status = 'served'").toPandas()
    )
    changes = changes.merge(run_sql(clicks_sql, data_dir).to_pandas(), "left").fillna(
        {"clicks": 0}
    )
    mean_overlap = changes.groupby("clicks").kept_share.mean()
    assert mean_overlap[0] > 0.7 and mean_overlap[1] > 0.7


def test_reranker_features_match_sql_and_ranking_is_no_worse_than_factor_score(
    spark, data_dir
):
    reranked = queries.reranked_goods(spark, data_dir)
    features = run_sql(sql.CANDIDATE_FEATURES, data_dir)
    assert_same_rows(reranked.select(features.column_names), features)

    rows = reranked.toPandas()
    assert mean_log_loss(rows.label, rows.fitted) < mean_log_loss(
        rows.label, rows.label.mean()
    )
    assert (
        rows.fitted.rank()[rows.label == 1].mean()
        >= rows.score.rank()[rows.label == 1].mean()
    )
    ordered = rows.sort_values(
        ["probability", "score", "item_id"], ascending=[False, False, True]
    )
    assert (ordered.groupby("user_code").cumcount() + 1 == ordered["rank"]).all()


def test_reranker_falls_back_to_factor_ranking_without_clicks_after_cutoff(
    spark, odd_dir, tmp_path
):
    source = table_path(odd_dir, "event_docs")
    run = rerank_goods(
        spark, source, odd_dir, str(tmp_path), "2030-01-01", candidates=12
    )
    assert_rows(
        run.candidates.select("label", "fitted", "probability").distinct(), [(0, 0, 0)]
    )
    assert 12 * run.goods_for_users.count() == 10 * run.candidates.count()
