import math

import numpy as np
import pytest

from clickmill.models.logistic import LinearClassifier
from clickmill.plans.points import queries
from clickmill.plans.points.evaluation import evaluate_classifier
from clickmill.plans.points.training import OVERRIDES, compare_overrides
from tests.support import add_rows, assert_rows, fit_logistic_regression, run_sql


@pytest.fixture(scope="module")
def sides(data_dir):
    points = run_sql(
        "SELECT * FROM labeled_points WHERE class_label IN (0, 1) AND len(features) = 3 "
        "AND len([x FOR x IN features IF isfinite(x)]) = 3 ORDER BY point_id",
        data_dir,
    ).to_pandas()
    return points[points.data_set == "train"], points[points.data_set == "test"]


def fit_reference_model(train, regularisation):
    return fit_logistic_regression(
        np.stack(train.features), train.class_label, regularisation
    )


def compute_reference_log_odds(train, regularisation, points):
    intercept, weights = fit_reference_model(train, regularisation)
    return intercept + np.stack(points.features) @ weights


def write_sample_points(folder, labels=(0.0, 0.0, 1.0, 0.0, 1.0, 1.0)):
    rows = [
        (i, "train", label, [float(i), 5.0, i % 2 - 0.5])
        for i, label in enumerate(labels)
    ]
    invalid = [
        (10, "train", -1.0, [1.0] * 3),
        (11, "Train", 1.0, [1.0] * 3),
        (12, "test", None, None),
    ]
    return add_rows(
        folder, "labeled_points", [*rows, *invalid, (13, "test", 1.0, [9.0, 5.0, 0.0])]
    )


def test_base_and_overridden_models_approximate_reference(spark, data_dir, sides):
    train, test = sides
    rows = (
        queries.logistic_overrides(spark, data_dir).toPandas().sort_values("point_id")
    )
    models = [("base", 0.01, 0.5, 0.03), ("overridden", 0.1, 0.55, 0.005)]
    for name, reg_param, threshold, tolerance in models:
        scores = rows[rows.model == name]
        expected = 1 / (1 + np.exp(-compute_reference_log_odds(train, reg_param, test)))
        np.testing.assert_allclose(scores.probability, expected, atol=tolerance)
        assert (scores.prediction == (scores.probability > threshold)).all()
        np.testing.assert_allclose(
            scores.accuracy, (scores.prediction == scores.class_label).mean()
        )


def test_later_overrides_take_precedence_without_mutating_base_params(spark, tmp_path):
    base_params = {"maxIter": 10, "regParam": 0.01}
    comparison = compare_overrides(
        spark, write_sample_points(tmp_path), base_params, OVERRIDES
    )
    keys = ("maxIter", "regParam", "threshold", "probabilityCol")
    actual = {
        model: [params[key] for key in keys]
        for model, params in comparison.settings.items()
    }
    assert actual["base"] == [10, 0.01, 0.5, "probability"]
    assert actual["overridden"] == [30, 0.1, 0.55, "myProbability"]
    assert base_params == {"maxIter": 10, "regParam": 0.01}
    assert_rows(comparison.scores.select("point_id", "accuracy"), [(13, 1.0)] * 2)


def test_classifies_linearly_separable_points(spark, tmp_path):
    # Four linearly separable training points and three test points.
    points = [
        ("train", 1.0, [0.0, 1.1, 0.1]),
        ("train", 0.0, [2.0, 1.0, -1.0]),
        ("train", 0.0, [2.0, 1.3, 1.0]),
        ("train", 1.0, [0.0, 1.2, -1.0]),
        ("test", 1.0, [-1.0, 1.5, 1.3]),
        ("test", 0.0, [3.0, 2.0, -0.1]),
        ("test", 1.0, [0.0, 2.2, -1.5]),
    ]
    source = add_rows(
        tmp_path, "labeled_points", [(i, *point) for i, point in enumerate(points)]
    )
    scores = compare_overrides(spark, source).scores.where("model = 'overridden'")
    rows = scores.orderBy("point_id").toPandas()
    np.testing.assert_allclose(rows.probability, [0.9354, 0.0914, 0.9187], atol=1e-3)
    assert list(rows.prediction) == [1, 0, 1] and set(rows.accuracy) == {1}


def test_coefficients_match_reference_model(spark, data_dir, sides):
    rows = queries.logistic_coefficients(spark, data_dir).toPandas().sort_values("term")
    assert (rows.train_rows == len(sides[0])).all()
    for name, reg_param in (("base", 0.01), ("overridden", 0.1)):
        expected = np.hstack(fit_reference_model(sides[0], reg_param))
        np.testing.assert_allclose(
            rows[rows.model == name].coefficient, expected, atol=1e-7
        )


def test_constant_feature_has_zero_coefficient(spark, tmp_path):
    write_sample_points(tmp_path)
    df = queries.logistic_coefficients(spark, str(tmp_path)).where("term = 'x2'")
    assert_rows(df, [("base", "x2", 0.0, 6), ("overridden", "x2", 0.0, 6)])


def test_parameter_search_losses_match_reference_models(spark, data_dir, sides):
    rows = queries.parameter_search(spark, data_dir).toPandas()
    assert (
        list(rows[rows.chosen].test_loss) == [rows.test_loss.min()] and len(rows) == 4
    )
    for row in rows.itertuples():
        for split, loss in zip(sides, (row.train_loss, row.test_loss)):
            negated_margins = compute_reference_log_odds(
                sides[0], row.regularisation, split
            ) * (1 - 2 * split.class_label)
            assert loss == pytest.approx(
                np.logaddexp(0, negated_margins).mean(), abs=1e-7
            )


@pytest.mark.parametrize(
    "query",
    [
        queries.logistic_overrides,
        queries.logistic_coefficients,
        queries.parameter_search,
    ],
)
def test_single_class_training_set_returns_no_rows(spark, tmp_path, query):
    write_sample_points(tmp_path, labels=(0.0, 0.0))
    assert query(spark, str(tmp_path)).count() == 0


def test_apply_model_returns_one_row_per_point(spark, tmp_path):
    features = [
        [1.0, 9.0, 9.0],
        [0.0, 0.0, 0.0],
        [1.0, 2.0],
        [math.nan, 0.0, 0.0],
        None,
    ]
    add_rows(
        tmp_path,
        "labeled_points",
        [(i, "x", None, row) for i, row in enumerate(features)],
    )
    model = LinearClassifier([math.log(3), 0, 0], intercept=0, threshold=0.5)
    assert_rows(
        queries.apply_model(spark, str(tmp_path), model),
        [
            (0, 0.75, 1.0),
            (1, 0.5, 0.0),
            (2, None, None),
            (3, None, None),
            (4, None, None),
        ],
    )


def test_evaluation_job_supports_any_feature_count(spark, tmp_path):
    points = [
        (0, "test", 1.0, [1.0]),
        (1, "test", 0.0, [-1.0]),
        (2, "test", 1.0, [1.0, 2.0]),
    ]
    source = add_rows(tmp_path, "labeled_points", points)
    result = evaluate_classifier(
        spark, source, str(tmp_path / "out"), 0.0, [math.log(3)], 0.8
    )
    assert_rows(result.scores, [(0, 0.75, 0.0), (1, 0.25, 0.0), (2, None, None)])
    assert_rows(result.quality, [("test", 2, 0.5, -math.log(0.75), 1.0)])
    assert_rows(
        result.thresholds.where("threshold_percent = 50"), [(50, 1, 0, 1, 0, 1.0)]
    )
    assert_rows(result.calibration, [(3, 1, 0.25, 0.0), (8, 1, 0.75, 1.0)])
