import shutil

import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from clickmill.sources.tables import table_path
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def test_stages_remove_injected_toxic_duplicate_and_contaminated_text(
    spark, data_dir, tmp_path
):
    base_docs = pd.read_parquet(table_path(data_dir, "documents"))
    item = generate_text("item", 20)
    passage = generate_text("passage", 60)
    clean_text = generate_text("clean", 300)
    # All of these texts, including the insults, are synthetic test data.
    injected_texts = {
        -1: f"{generate_text(1, 80)} stupid worthless idiot, disgusting pathetic loser",
        -2: f"{clean_text} again",
        -3: clean_text,
        -4: f"{generate_text(4, 200)}<{passage}",
        -5: f"{generate_text(5, 200)}>{passage}",
        -6: f"{generate_text(6, 100)} {item}",
    }
    injected_docs = pd.DataFrame(
        {"doc_id": injected_texts.keys(), "text": injected_texts.values(), "n_chars": 0}
    )
    pd.concat(
        [base_docs, injected_docs.assign(source="rare")], ignore_index=True
    ).to_parquet(table_path(tmp_path, "documents"))
    pd.DataFrame({"item_id": [1], "text": [item]}).to_parquet(
        table_path(tmp_path, "benchmark")
    )
    shutil.copy(table_path(data_dir, "labels"), tmp_path)

    mix = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "mix"))
    expected_texts = {
        -3: clean_text,
        -4: f"{generate_text(4, 200)}<",
        -5: f"{generate_text(5, 200)}>",
    }
    actual_rows = (
        mix.where("source = 'rare'").select("doc_id", "text", "epoch").collect()
    )
    assert sorted(actual_rows) == sorted(
        (*row, epoch) for row in expected_texts.items() for epoch in (1, 2, 3)
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "mix"))


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    source = str(tmp_path)
    target = str(tmp_path / "stages")
    calls = []
    for name in ("documents", "labels", "benchmark"):
        documents(spark, ["a", "bé", None]).write.parquet(table_path(source, name))

    def drop_first(spark, docs, sf_dir):
        calls.append("drop_first")
        return docs.where("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        failing_df = docs.withColumn("text", raise_error("lost").cast("string"))
        return failing_df if len(calls) == 2 else docs.where("text IS NULL")

    stages = [(stage.__name__, stage) for stage in (drop_first, fail_once)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_stage_checkpoints(spark, source, target)
    report = corpus_pipeline.run_with_stage_checkpoints(spark, source, target).collect()
    assert report == [
        (0, "input", 3, 4),
        (1, "drop_first", 2, 3),
        (2, "fail_once", 1, 0),
    ]
    assert calls == ["drop_first", "fail_once", "fail_once"]

    documents(spark, ["late"]).write.mode("append").parquet(
        table_path(source, "benchmark")
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run_with_stage_checkpoints(spark, source, target)


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, data_dir, tmp_path, is_empty
):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "no id"),
        (4, "said twice"),
        (4, "said twice"),
    ]
    docs = with_clashing_columns(
        documents(spark, [] if is_empty else rows)
    ).withColumns(
        {
            name: lit(None).cast("string")
            for name in ("lang", "source", "toxicity", "kept")
        }
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    actual_rows = docs.collect()
    assert len(actual_rows) == (0 if is_empty else 5) and {
        row[:2] for row in actual_rows
    } <= set(rows)
    assert all(map(has_clashing_columns, actual_rows))
