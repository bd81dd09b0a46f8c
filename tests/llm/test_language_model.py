import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm.language_model import fit_language_model, score_documents
from clickmill.llm.lattice import END, Lattices, Pieces
from clickmill.llm.queries import PIECE_VOCABULARY
from clickmill.llm.vocabularies import resolve_vocabulary_path
from clickmill.session import BROADCAST_BYTES_KEY, session_settings
from tests.llm.support import documents, generate_text, with_clashing_columns, words_of
from tests.support import assert_rows

WEIGHTS = {
    b" a": 5,
    b"a": 3,
    b"b": 2,
    b"ab": 4,
    b"bab": 1.5,
    b" abc": 1,
    "é".encode(): 2,
}
VOCABULARY = dict.fromkeys([b"", *(bytes([byte]) for byte in range(256)), *WEIGHTS])
TOKEN_IDS = {piece: token_id for token_id, piece in enumerate(VOCABULARY)}


def enumerate_segmentations(data):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in TOKEN_IDS:
            yield from (
                [TOKEN_IDS[data[:size]], *rest]
                for rest in enumerate_segmentations(data[size:])
            )


def test_lattice_marginals_and_expected_counts_match_brute_force():
    pieces = Pieces.of(WEIGHTS, 1.0)
    words = ["ababab", "a", "abcé", "z", "babab"]
    log_marginals = []
    expected_counts = np.zeros(len(TOKEN_IDS))
    for frequency, word in enumerate(words, 1):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        probabilities = [
            math.exp(pieces.log_probabilities[path].sum()) for path in paths
        ]
        log_marginals.append(math.log(sum(probabilities)))
        for path, probability in zip(paths, probabilities):
            np.add.at(
                expected_counts, path, frequency * probability / sum(probabilities)
            )
    lattices = Lattices(pa.array(words), pieces)
    np.testing.assert_allclose(lattices.log_marginals(), log_marginals)
    np.testing.assert_allclose(
        lattices.expected_counts(np.arange(1, 6)), expected_counts, atol=1e-12
    )


@pytest.mark.parametrize("broadcast_limit", [0, 4000, 1 << 26])
def test_scores_are_independent_of_broadcast_threshold(spark, broadcast_limit):
    train_texts = [generate_text(seed, 200) for seed in range(20)] + [
        "",
        None,
        "Ab AB\x0cab",
        "Ab AB\x0cab",
    ]
    rows = [
        (1, generate_text(99, 50_000)),
        (2, "aB É é\xa0x"),
        (3, ""),
        (4, None),
        (5, "ab" * 5000),
    ]
    rows += [
        (2, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (6, generate_text(5, 300)),
        (6, generate_text(5, 300)),
    ]
    with session_settings(spark, {BROADCAST_BYTES_KEY: broadcast_limit}):
        model = fit_language_model(
            documents(spark, train_texts), Pieces.of(WEIGHTS, 1.0)
        )
        scored_df = score_documents(
            with_clashing_columns(documents(spark, rows)), model
        )

    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    smoothed_total = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, text):
        words = words_of(text)
        train_counts = [counts[token] for token in [*words, None]]
        log_marginals = (
            Lattices(pa.array(words), model.pieces).log_marginals() if words else []
        )
        score = (sum(log_marginals) + model.pieces.log_probabilities[END]) / math.log(
            10
        )
        baseline_score = sum(
            math.log10((count + 1) / smoothed_total) for count in train_counts
        )
        return (
            doc_id,
            len(train_counts),
            sum(map(bool, train_counts)),
            baseline_score,
            float(score),
        )

    assert model.tokens == counts.total()
    assert_rows(scored_df, [build_expected_row(*row) for row in rows])


def test_training_improves_held_out_likelihood(spark):
    pieces = Pieces.load(resolve_vocabulary_path(PIECE_VOCABULARY))
    train_df = documents(spark, [generate_text(1, 20_000)])
    held_out_df = documents(spark, [generate_text(2, 500)])
    initial_model, trained_model = (
        fit_language_model(train_df, pieces, steps) for steps in (0, 1)
    )
    assert np.exp(trained_model.pieces.log_probabilities).sum() == pytest.approx(1)
    before, after = (
        score_documents(held_out_df, model).first().score
        for model in (initial_model, trained_model)
    )
    assert before < after < 0


def test_scores_every_row_in_large_duplicate_groups(spark):
    group_sizes = {None: 10_000, 1: 4096, 2: 4097, 3: 1}
    docs = documents(
        spark, [(doc_id, "ab b") for doc_id in Counter(group_sizes).elements()]
    )
    scored_rows = score_documents(
        docs, fit_language_model(docs, Pieces.of(WEIGHTS, 1.0), 0)
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == group_sizes
    assert len({row[1:] for row in scored_rows}) == 1


def test_training_and_scoring_handle_empty_input(spark):
    model = fit_language_model(documents(spark, []), Pieces.of(WEIGHTS, 1.0))
    assert score_documents(documents(spark, []), model).count() == 0
    assert_rows(
        score_documents(documents(spark, ["a b"]), model).drop("score"),
        [(0, 3, 0, 0.0)],
    )


def test_preserves_null_ids_for_duplicate_texts(spark):
    docs = documents(spark, [(None, "a b"), (-1, "a b"), (None, None), (-1, None)])
    model = fit_language_model(docs, Pieces.of({b"a": 1.0}, 1.0), refinements=0)
    scored_rows = score_documents(docs, model).select("doc_id", "n_tokens").collect()
    assert set(scored_rows) == {(None, 3), (-1, 3), (None, 1), (-1, 1)}
