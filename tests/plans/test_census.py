import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import expr

from clickmill.plans.census import classifiers, features, queries, sql
from clickmill.plans.census.audits import audit_census_files
from clickmill.plans.census.cleaning import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    clean_rows,
)
from clickmill.plans.census.explanation import explain_income_model
from clickmill.sources.lines import read_lines
from clickmill.sources.tables import table_path
from tests.support import (
    add_lines,
    assert_rows,
    assert_same_rows,
    fit_logistic_regression,
    mean_log_loss,
    run_sql,
    write_text,
)
from tests.test_queries_match_sql import QUERIES_WITH_SQL, query_name

CENSUS_QUERIES = [
    query for query in QUERIES_WITH_SQL if query.__module__ == queries.__name__
]


def line(age="30", workclass="w", fnlwgt="1", label="<=50K"):
    """Build a synthetic census CSV line."""
    return f"{age}, {workclass}, {fnlwgt}, e, 9, m, o, r, w, s, 0, 0, 40, c, {label}"


EDGE_CASE_LINES = [
    line(),
    line(fnlwgt="?", label="<=50K."),
    line(age="\t+07 ", workclass='"W x', label=">50K,extra"),
    line(workclass="🙂", label="<=50k"),
    line(workclass="～"),
    *(
        line(age=age, workclass="unclean")
        for age in ("?", "", "2147483648", "3.0", "３")
    ),
    *(line(label="?"), line(workclass=" ? "), "30, w", "\t", " ", ""),
]


@pytest.fixture(scope="module")
def rows(data_dir):
    return (
        run_sql(sql.CLEAN_ROWS, data_dir).to_pandas().set_index("line_id").sort_index()
    )


def collect_by_line(df, expected):
    actual = df.toPandas().set_index("line_id").sort_index()
    assert actual.label.to_dict() == expected.label.to_dict() and actual.index.is_unique
    return actual


def one_hot_encode(rows):
    encoded = pd.get_dummies(
        rows.drop(columns="label"), columns=list(CATEGORICAL_FIELDS)
    )
    return encoded.to_numpy(float)


def roc_area(labels, scores):
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


@pytest.mark.parametrize("query", CENSUS_QUERIES, ids=query_name)
def test_query_matches_sql_on_edge_case_lines(spark, tmp_path, query):
    add_lines(tmp_path, "census_lines", EDGE_CASE_LINES, "base-0.csv")
    add_lines(
        tmp_path,
        "census_lines",
        [*EDGE_CASE_LINES, line(workclass="new")],
        "later.csv",
        100,
    )
    assert_same_rows(
        query(spark, str(tmp_path)), run_sql(QUERIES_WITH_SQL[query], tmp_path)
    )


def test_raw_file_audit_matches_sql_on_line_table(spark, tmp_path):
    add_lines(tmp_path, "census_lines", EDGE_CASE_LINES)
    source = write_text(tmp_path / "in", "a.csv", EDGE_CASE_LINES)
    audit = audit_census_files(spark, source, str(tmp_path / "out"))
    assert_same_rows(audit.missing_values, run_sql(sql.MISSING_VALUES, tmp_path))
    assert_same_rows(audit.label_spellings, run_sql(sql.LABEL_SPELLINGS, tmp_path))
    assert {row.edge for row in audit.bin_edges.where("field = 'age'").collect()} == {
        7,
        30,
    }


def test_feature_drift_is_detected_only_in_changed_fields(spark, tmp_path):
    baseline_lines = [line(age="31"), line(age="45")]
    drifted_lines = [
        line(age="39"),
        line(age="40"),
        line(age="49"),
        line("-2147483648", workclass="new"),
    ]
    add_lines(tmp_path, "census_lines", baseline_lines, "base.csv")
    add_lines(tmp_path, "census_lines", drifted_lines, "later.csv", first_id=10)
    assert_rows(
        queries.feature_drift(spark, str(tmp_path)).where("distance > 0"),
        [("age", 0.25, "-2000000000", 1, 1), ("workclass", 0.25, "new", 1, 1)],
    )


def test_prepare_vectors_writes_mllib_vectors_and_rejects_overwrite(spark, tmp_path):
    source = write_text(
        tmp_path / "in", "a.csv", [line(), line(workclass="a", label=">50K")]
    )
    target = str(tmp_path / "out")
    features.prepare_vectors(spark, source, target, mark_with_one=True)
    with pytest.raises(FileExistsError):
        features.prepare_vectors(spark, source, target)
    vectors = dict(spark.read.load(target).select("label", "features").collect())
    assert vectors[0] == SparseVector(
        14, [*range(5), *range(6, 14)], [30, 9, 0, 0, 40] + [1] * 8
    )


def test_approx_bin_edges_are_within_rank_error_bounds(spark, data_dir, rows):
    edges = queries.approx_bin_edges(spark, data_dir).collect()
    assert len(edges) == 5 * 31
    for field, edge_number, edge, row_count in edges:
        assert row_count == len(rows) and (rows[field] == edge).any()
        assert (rows[field] < edge).mean() - 0.005 <= edge_number / 32
        assert (rows[field] <= edge).mean() + 0.005 >= edge_number / 32


def test_boosted_trees_outperform_mean_and_single_feature_baselines(
    spark, data_dir, rows
):
    predictions = collect_by_line(queries.boosted_trees(spark, data_dir), rows)
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    assert mean_log_loss(rows.label, predictions.probability) < mean_log_loss(
        rows.label, rows.label.mean()
    )
    best_feature_auc = max(
        roc_area(rows.label, rows[field]) for field in NUMERIC_FIELDS
    )
    assert roc_area(rows.label, predictions.probability) >= best_feature_auc


def test_logistic_baseline_converges_to_reference_solution(spark, data_dir, rows):
    predictions = collect_by_line(queries.logistic_baseline(spark, data_dir), rows)
    design_matrix = one_hot_encode(rows)
    intercept, weights = fit_logistic_regression(design_matrix, rows.label, 0.01)
    expected = 1 / (1 + np.exp(-intercept - design_matrix @ weights))
    np.testing.assert_allclose(predictions.probability, expected, atol=0.005)


@pytest.mark.parametrize(("label_text", "label"), [("<=50K", 0), (">50K", 1)])
def test_single_class_data_yields_constant_predictions(
    spark, tmp_path, label_text, label
):
    add_lines(
        tmp_path,
        "census_lines",
        [line(age=str(age), label=label_text) for age in range(5)],
    )
    assert set(
        queries.logistic_baseline(spark, str(tmp_path)).toPandas().probability
    ) == {label}
    assert set(queries.boosted_trees(spark, str(tmp_path)).toPandas().prediction) == {
        label
    }


def test_stacked_log_odds_are_linear_in_leaf_indicators(spark, data_dir, rows):
    predictions = collect_by_line(queries.trees_then_logistic(spark, data_dir), rows)
    leaves = np.stack(predictions.leaves)
    assert leaves.shape[1] == 10 and leaves.min() == 0 and leaves.max() <= 7
    one_hot = np.eye(8)[leaves].reshape(len(predictions), -1)
    log_odds = -np.log(1 / predictions.probability - 1)
    np.testing.assert_allclose(
        one_hot @ np.linalg.lstsq(one_hot, log_odds)[0], log_odds, atol=1e-8
    )
    base_rate = predictions[predictions.side == "train"].label.mean()
    for _, split in predictions.groupby("side"):
        assert mean_log_loss(split.label, split.probability) < mean_log_loss(
            split.label, base_rate
        )


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (queries.trees_then_logistic, "probability"),
        (queries.boosting_stages, "probabilities"),
    ],
)
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, query, score):
    def fit_predict(run_name, flipped_ids):
        for file_name, first_id in (("base.csv", 0), ("followup.csv", 60)):
            labels = {
                i: (i % 60 > 30) != (i in flipped_ids)
                for i in range(first_id, first_id + 60)
            }
            lines = [
                line(i % 60, label=">50K" if is_positive else "<=50K")
                for i, is_positive in labels.items()
            ]
            add_lines(tmp_path / run_name, "census_lines", lines, file_name, first_id)
        return query(spark, str(tmp_path / run_name)).orderBy("line_id").toPandas()

    before = fit_predict("before", set())
    after = fit_predict("after", set(before[before.side == "test"].line_id))
    assert (before.label != after.label).any()
    np.testing.assert_allclose(
        np.stack(after[score]), np.stack(before[score]), atol=1e-6
    )


def test_best_tree_count_minimizes_test_loss(spark, data_dir, rows):
    staged = classifiers.score_after_each_tree(
        spark, table_path(data_dir, "census_lines")
    )
    predictions = collect_by_line(staged.rows, rows)
    losses = staged.losses.toPandas()
    assert len({stages[0] for stages in predictions.probabilities}) <= 8
    for name, split in predictions.groupby("side"):
        expected = [
            mean_log_loss(split.label, stage)
            for stage in np.stack(split.probabilities).T
        ]
        np.testing.assert_allclose(losses[f"{name}_loss"], expected)
    assert len(losses) == 10 and losses.train_loss[9] < losses.train_loss[0]
    assert staged.best_tree_count == losses.test_loss.argmin() + 1


def test_model_comparison_evaluates_each_model_on_holdout_files(spark, data_dir, rows):
    metrics = queries.model_comparison(spark, data_dir).toPandas().set_index("model")
    staged = collect_by_line(queries.boosting_stages(spark, data_dir), rows)
    is_train = (staged.side == "train").to_numpy()
    design_matrix = one_hot_encode(rows)
    design_matrix = design_matrix[:, design_matrix[is_train].std(axis=0) > 0]
    intercept, weights = fit_logistic_regression(
        design_matrix[is_train], rows.label[is_train], 0.01
    )
    probabilities = {
        "logistic": 1 / (1 + np.exp(-intercept - design_matrix @ weights)),
        "trees": np.stack(staged.probabilities)[:, -1],
    }
    labels = rows.label[~is_train]
    for model, values in probabilities.items():
        scores = pd.Series(values, rows.index)[~is_train]
        accuracy = ((scores > 0.5) == labels).mean()
        expected = (
            len(labels),
            accuracy,
            mean_log_loss(labels, scores),
            roc_area(labels, scores),
        )
        np.testing.assert_allclose(metrics.loc[model], expected, atol=0.003)
    baseline_loss = mean_log_loss(labels, rows.label[is_train].mean())
    assert metrics.log_loss["trees_then_logistic"] < baseline_loss


@pytest.mark.parametrize("stacked", [False, True], ids=["trees", "stacked"])
def test_exported_sql_rules_reproduce_model_predictions(
    spark, data_dir, tmp_path, stacked
):
    source = table_path(data_dir, "census_lines")
    classifiers.train_income_model(spark, source, str(tmp_path), stacked=stacked)
    nodes = explain_income_model(spark, str(tmp_path)).toPandas()
    assert nodes.groupby("field").field_importance.first().sum() == pytest.approx(1)

    leaves = nodes.dropna(subset="log_odds")
    log_odds_sql = " + ".join(
        f"if({rule}, {log_odds}D, 0)"
        for rule, log_odds in zip(leaves.rule, leaves.log_odds)
    )
    model = classifiers.load_income_model(spark, str(tmp_path))
    assert (model.leaf_model is not None) == stacked
    scored_df = model.score(clean_rows(read_lines(spark, source)))
    scores = scored_df.select(
        "probability", expr(log_odds_sql).alias("log_odds")
    ).toPandas()
    np.testing.assert_allclose(1 / (1 + np.exp(-scores.log_odds)), scores.probability)
