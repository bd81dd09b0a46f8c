"""The corpus queries on the generated tables: equal to SQL, or accurate on held-out labels."""

import shutil
import zlib

import pandas as pd
import pytest

from clickmill.llm import queries, sql
from clickmill.sources.tables import table_path
from clickmill.storage.scratch import ScratchTables
from tests.llm.support import words_of
from tests.support import assert_same_rows, run_sql
from tests.test_executor_loss import simulate_executor_loss

QUERIES_WITH_SQL = {
    queries.url_verdicts: sql.URL_RULE_MATCHES,
    queries.repeated_bytes: sql.REPEATED_BYTES,
    queries.nearest_vectors: sql.NEAREST_VECTORS,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
}


def read_pandas_table(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def in_fold(rows, folds, fold):
    return rows.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_results_equal_sql_although_executors_get_lost(
    spark, data_dir, monkeypatch, query
):
    write = ScratchTables.write

    def write_and_lose(scratch, frame):
        stored = write(scratch, frame)
        simulate_executor_loss(spark)
        return stored

    monkeypatch.setattr(ScratchTables, "write", write_and_lose)
    expected = run_sql(QUERIES_WITH_SQL[query], data_dir)
    found = query(spark, data_dir)
    simulate_executor_loss(spark)
    assert_same_rows(found.select(expected.column_names), expected)


def test_whole_items_leak_and_every_leak_shares_words_with_its_item(spark, data_dir):
    rows = queries.benchmark_leaks(spark, data_dir).toPandas()
    items = dict(read_pandas_table(data_dir, "benchmark").values)
    assert rows.contaminated.any()
    for row in rows.merge(
        read_pandas_table(data_dir, "documents"), "right"
    ).itertuples():
        assert {item for item, text in items.items() if text in row.text} <= set(
            row.leaked_items
        )
        for item in row.leaked_items:
            assert len(set(words_of(items[item])) & set(words_of(row.text))) >= 8


def test_every_source_comes_near_its_target(spark, data_dir):
    rows = (
        queries.source_mix(spark, data_dir)
        .toPandas()
        .merge(read_pandas_table(data_dir, "documents"))
    )
    assert (rows["size"] == rows.text.map(words_of).map(len)).all()
    assert (rows.taken <= 3 * rows["size"]).all()
    sources = rows.groupby("source")
    assert sources.target.first().sum() == pytest.approx(rows["size"].sum())
    assert (
        abs(sources.taken.sum() - sources.target.first()) <= sources["size"].max() / 2
    ).all()


def test_held_out_documents_do_not_train_the_language_model(spark, small_dir):
    rows = queries.document_likelihoods(spark, small_dir).toPandas()
    assert (rows.held_out == in_fold(rows, 7, 2)).all() and (rows.score < 0).all()
    assert (rows.train_tokens == rows.n_tokens[~rows.held_out].sum()).all()
    assert list(rows[rows.n_known < rows.n_tokens].held_out.unique()) == [True]


@pytest.mark.parametrize(
    ("query", "label", "folds"),
    [
        (queries.toxicity_scores, "toxic", (5, 0)),
        (queries.quality_scores, "quality", (4, 2)),
    ],
)
def test_classifiers_are_accurate_on_labels_that_they_cannot_have_used(
    spark, data_dir, tmp_path, query, label, folds
):
    truth = read_pandas_table(data_dir, "labels")
    misleading = truth.assign(
        **{label: truth[label] ^ in_fold(truth, *folds).astype("int32")}
    )
    misleading.to_parquet(table_path(tmp_path, "labels"))
    shutil.copy(table_path(data_dir, "documents"), tmp_path)

    folders = data_dir, str(tmp_path)
    rows, misled = (
        query(spark, folder).toPandas().sort_values("doc_id") for folder in folders
    )
    assert list(misled.score) == pytest.approx(list(rows.score), abs=1e-4)
    assert (rows.held_out == in_fold(rows, *folds)).all() and rows.score.between(
        0, 1
    ).all()
    held_out = rows[rows.held_out].merge(truth)
    accuracy_by_class = (
        (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    )
    assert accuracy_by_class.mean() > 0.8
