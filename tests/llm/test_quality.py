from itertools import pairwise, product

import numpy as np
import pytest

from clickmill.llm.crf import forward_backward, loss_and_gradient, minimise
from clickmill.llm.quality import QualitySettings, fit_quality, with_quality
from clickmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def good_text(seed, lines):
    return "\n".join(
        f"{generate_text(f'{seed}/{i}', 8 + i % 20).capitalize()}."
        for i in range(lines)
    )


def junk(seed, lines):
    """Generate intentionally corrupted text."""
    return good_text(seed, lines).upper().replace(" ", "$$$ ")


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(good_text if i % 3 else junk)(i, 1 + i % 7) for i in range(240)]
    labels = make_labels_df(spark, [(i, int(i % 3 > 0)) for i in range(240)])
    return fit_quality(documents(spark, texts), labels, QualitySettings(evaluations=15))


def test_forward_backward_matches_brute_force():
    emissions = np.random.default_rng(0).normal(0, 2, 9)
    chain_lengths = [5, 0, 1, 3]
    transition_weight = 0.8
    marginals = []
    expected_agreements = 0
    log_partition = 0
    for chain in np.split(emissions, np.cumsum(chain_lengths)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(chain))))
        agreement_counts = np.array(
            [sum(a == b for a, b in pairwise(row)) for row in labellings]
        )
        weights = np.exp(labellings @ chain + transition_weight * agreement_counts)
        marginals += list(weights @ labellings / weights.sum())
        expected_agreements += weights @ agreement_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, np.array(chain_lengths), transition_weight)
    np.testing.assert_allclose(
        np.hstack(actual), [*marginals, expected_agreements, log_partition]
    )


def test_gradient_matches_finite_differences_and_is_zero_at_optimum():
    rng = np.random.default_rng(1)
    chains = rng.normal(size=(60, 3)), rng.integers(0, 2, 60), np.array([25, 35])
    initial_params = rng.normal(size=4)

    def objective(params):
        return loss_and_gradient(params, *chains) / 60

    loss_diffs = [
        objective(initial_params + step)[0] - objective(initial_params - step)[0]
        for step in 1e-6 * np.eye(4)
    ]
    np.testing.assert_allclose(
        objective(initial_params)[1:], np.array(loss_diffs) / 2e-6, atol=1e-6
    )
    assert np.abs(objective(minimise(objective, initial_params, 40))[1:]).max() < 1e-5


def test_quality_is_length_weighted_mean_of_line_scores(spark, model):
    good = good_text("first", 6)
    bad = junk("second", 4)
    row = with_quality(documents(spark, [f"{good}\n \n{bad}"]), model).first()
    assert [line.line_no for line in row.lines if line.good < 0.5] == [8, 9, 10, 11]
    assert row.quality == pytest.approx(len(good) / len(good + bad), abs=0.05)


def test_scores_null_blank_long_and_duplicate_texts(spark, model):
    long_text = f"{good_text('head', 3000)}\n{junk('tail', 9000)}"
    rows = [
        (1, None),
        (1, ""),
        (2, " \n\t"),
        (None, long_text),
        *[(3, good_text("same", 3))] * 2,
    ]
    scored_rows = with_quality(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert [row.quality for row in scored_rows] == pytest.approx(
        [0, 0, 0, 0.18, 1, 1], abs=0.03
    )
    assert len(scored_rows[3].lines) == 12_000 and all(
        map(has_clashing_columns, scored_rows)
    )
    assert with_quality(documents(spark, []), model).count() == 0


def test_quality_is_neutral_without_training_labels(spark):
    docs = documents(spark, ["One line.\nAnother."])
    assert (
        with_quality(docs, fit_quality(docs, make_labels_df(spark, []))).first().quality
        == 0.5
    )
