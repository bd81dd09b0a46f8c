import pyarrow as pa
import pytest

from clickmill.llm.corpus import sample_per_class
from clickmill.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    ngram_presence,
    with_toxicity,
)
from clickmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)

# Synthetic words used in place of real insults.
INSULTS = ("grotwig", "snarfle", "zwörg")


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(i, 80)} {INSULTS[i % 3] * (i % 4 == 0)}" for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    return fit_toxicity(documents(spark, texts), make_labels_df(spark, labels))


def test_features_are_distinct_ngrams_of_padded_words():
    texts = ["Banana, BAN!", "", "a ban"]
    expected = [
        {
            f" {word} "[start : start + size]
            for word in words
            for size in (3, 4, 5)
            for start in range(len(word) + 3 - size)
        }
        for words in (["banana", "ban"], [], ["a", "ban"])
    ]
    doc_indices, features, _ = ngram_presence(
        pa.array(texts), ToxicitySettings(longest=5)
    )
    actual = [features[doc_indices == i].tolist() for i in range(3)]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(set(actual[0]) & set(actual[2])) == len(expected[0] & expected[2])


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 150_000)
    toxic_rows = [(1, f"{long_text} snarfle"), (None, "ZWÖRG!!"), (2, "you grotwigs")]
    clean_rows = [
        (1, long_text),
        (None, generate_text(1000, 40)),
        (3, ""),
        (4, None),
        (4, None),
    ]
    docs_df = with_clashing_columns(documents(spark, toxic_rows + clean_rows))
    scored_rows = with_toxicity(docs_df, model).collect()
    assert [row.toxicity >= 0.5 for row in scored_rows] == [True] * 3 + [False] * 5
    assert len({row.toxicity for row in scored_rows[-3:]}) == 1
    assert all(map(has_clashing_columns, scored_rows))
    assert [row[:2] for row in drop_toxic(docs_df, model).collect()] == clean_rows
    assert with_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, labels, is_toxic):
    docs_df = documents(spark, ["some text"])
    prior_model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert (with_toxicity(docs_df, prior_model).first().toxicity >= 0.5) == is_toxic


def test_sample_is_capped_per_class_and_skips_invalid_labels(spark):
    labels = [(i, 0) for i in range(30)] + [
        (0, 1),
        (31, None),
        (32, 7),
        (None, 1),
        (99, 1),
    ]
    sample = sample_per_class(
        documents(spark, ["x"] * 40), make_labels_df(spark, labels), "toxic", 5
    )
    assert sorted(row.label for row in sample.frame.collect()) == [0] * 5 + [1]


def test_sample_deduplicates_by_doc_id(spark):
    docs_df = documents(
        spark, [*((1, f"text {i % 7}") for i in range(100)), (1, None), (2, "x")]
    )
    sample = sample_per_class(
        docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), "toxic", 5
    )
    assert sorted(sample.frame.collect()) == [(1, "text 6", 1), (2, "x", 0)]
