import random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import near_duplicates
from clickmill.llm.minhash import probe_order, shingle_sets, signatures
from clickmill.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    find_duplicate_groups,
    has_clashing_columns,
    generate_text,
    shingles_of,
    with_clashing_columns,
)
from tests.support import assert_rows


def mutate_words(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.fixture
def confirmed_edges(monkeypatch):
    """Record the number of candidate edges sent for verification in each pass."""
    edge_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(edges, *args):
        edge_counts.append(edges.count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return edge_counts


@pytest.mark.parametrize("words", [12, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    starts = (
        10_000 * pair + offset for pair in range(60) for offset in (0, words // 6)
    )
    texts = [make_numbered_words(start, words) for start in starts]
    minhashes = signatures(shingle_sets(pa.array(texts), 5), probe_order(240))
    left, right = map(shingles_of, texts[:2])
    jaccard = len(left & right) / len(left | right)
    assert np.mean(minhashes[::2] == minhashes[1::2]) == pytest.approx(
        jaccard, abs=0.02
    )


def test_duplicate_groups_match_brute_force(spark):
    base_text = generate_text("base", 200)
    texts = [mutate_words(base_text, seed, seed % 9) for seed in range(60)]
    texts += [make_numbered_words(8 * step, 80) for step in range(25)]
    # Two pairs exactly at the Jaccard threshold (75/100 and 3/4 shingles), and one just below it.
    texts += [
        make_numbered_words(1000, 104),
        make_numbered_words(1000, 79),
        make_numbered_words(2000, 8),
        make_numbered_words(2000, 7),
    ]
    texts += [make_numbered_words(3000, 104), make_numbered_words(3000, 78)]
    texts += [
        "One two",
        "one\x0bTWO ",
        "one two x",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "",
        " \n",
        None,
        "",
    ]
    texts += [
        generate_text("long", 100_000),
        mutate_words(generate_text("long", 100_000), 1, 50),
    ]
    rows = [(500 - i, text) for i, text in enumerate(texts)]
    docs = with_clashing_columns(
        documents(spark, [*rows, *rows[:3], (None, base_text)])
    )
    assert_rows(near_duplicate_groups(docs), find_duplicate_groups(rows))


@pytest.mark.usefixtures("nothing_fits")
def test_later_passes_find_pairs_dissimilar_to_first_bucket_representative(
    spark, monkeypatch, confirmed_edges
):
    def assign_single_bucket(minhashes, bands):
        return np.zeros((len(minhashes), bands), np.int64)

    monkeypatch.setattr(near_duplicates, "band_buckets", assign_single_bucket)
    rows = list(
        enumerate(mutate_words(generate_text(i // 2, 100), i, 1) for i in range(8))
    )
    groups = near_duplicate_groups(documents(spark, rows), SimilaritySettings(bands=1))
    assert_rows(groups, find_duplicate_groups(rows))
    assert len(confirmed_edges) > 1


def test_large_groups_and_boilerplate_require_few_comparisons(spark, confirmed_edges):
    duplicates = [
        mutate_words(generate_text("base", 300), seed, 1) for seed in range(400)
    ]
    boilerplate = [
        f"{generate_text('frame', 100)} {generate_text(seed, 22)}"
        for seed in range(400)
    ]
    groups = near_duplicate_groups(documents(spark, duplicates + boilerplate))
    assert groups.where("kept").count() == 401
    assert sum(confirmed_edges) < 5 * 400


def test_avoids_all_pairs_comparison_for_boilerplate_with_near_duplicates(
    spark, confirmed_edges
):
    pages = [
        f"{generate_text('frame', 100)} {generate_text(i // 2, 22)} {i}"
        for i in range(1000)
    ]
    rows = list(
        enumerate(
            [
                *pages,
                *(
                    f"{generate_text('frame', 100)} {generate_text(-n, n)}"
                    for n in (12, 15)
                ),
            ]
        )
    )
    assert_rows(
        near_duplicate_groups(documents(spark, rows)), find_duplicate_groups(rows)
    )
    assert sum(confirmed_edges) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text("text", 100)
    rows = [
        (2, text),
        (1, mutate_words(text, 1, 1)),
        (3, "twice"),
        (3, "twice"),
        (4, "a"),
        (4, "b"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, text), (5, None), (6, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and all(
        map(has_clashing_columns, deduplicated_df.collect())
    )
    expected = [rows[1], rows[2], rows[5], (None, text), (5, None), (6, None)]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
