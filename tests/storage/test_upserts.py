from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from clickmill.operators.deliveries import merge_deliveries
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage import upserts
from clickmill.storage.housekeeping import list_obsolete
from clickmill.storage.upserts import UpsertTable
from tests.support import assert_rows

SCHEMA = "key int, total bigint"


def make_totals_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return UpsertTable(spark, str(path), SCHEMA, sum_by_key)


def test_upsert_is_idempotent_and_compacts_batches(spark, tmp_path):
    expected = Counter()
    for batch_id in range(11):
        changes = [(batch_id % 3, 1), (None, batch_id)]
        expected.update(dict(changes))
        table = make_totals_table(spark, tmp_path)
        for _ in range(2):
            table.upsert(create_local_dataframe(spark, changes, SCHEMA), batch_id)
        assert_rows(table.read(), expected.items())
    batch_dirs = {file.split("/")[-3] for file in table.read().inputFiles()}
    assert batch_dirs == {"batches-0-10"}


def test_compacting_small_batches_does_not_rewrite_large_batch(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    table.upsert(spark.range(200_000).selectExpr("int(id) AS key", "1L AS total"), 0)
    for batch_id in range(1, 8):
        table.upsert(create_local_dataframe(spark, [(7, 1)], SCHEMA), batch_id)
    assert [path.name for path in tmp_path.glob("batches-0-*")] == ["batches-0-0"]
    assert_rows(table.read().where("total > 1"), [(7, 8)])


def test_cleanup_removes_only_superseded_directories_from_same_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "_SUPERSEDED_FOLDERS_KEPT", 0)
    changes = create_local_dataframe(spark, [(1, 1)], SCHEMA)
    make_totals_table(spark, tmp_path).upsert(changes, 0)
    table = make_totals_table(spark, tmp_path)
    for batch_id in (1, 2, 3):
        table.upsert(changes, batch_id)
    assert {path.name for path in tmp_path.iterdir()} == {"batches-0-0", "batches-0-3"}
    assert list_obsolete(spark, str(tmp_path)) == [f"{tmp_path}/batches-0-0"]
    assert_rows(table.read(), [(1, 4)])


def test_merge_deliveries_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = [(name, 1, total) for name, total in zip("abcd", (1, 10, 100, 1000))]
    changes = create_local_dataframe(spark, rows, f"delivery string, {SCHEMA}")
    table = make_totals_table(spark, tmp_path)
    original_upsert = table.upsert_deliveries

    def fail_on_second_batch(df, delivery_names):
        if table.next_batch_id() == 1:
            df = df.withColumn("total", raise_error("stopped").cast("bigint"))
        original_upsert(df, delivery_names)

    monkeypatch.setattr(table, "upsert_deliveries", fail_on_second_batch)
    with pytest.raises(Exception, match="stopped"):
        merge_deliveries(table, changes, steps=2)
    table = make_totals_table(spark, tmp_path)
    assert_rows(table.read(), [(1, 11)])

    for _ in range(2):
        merge_deliveries(table, changes, steps=2)
        assert_rows(table.read(), [(1, 1111)])
    assert_rows(table.applied_deliveries(), [(name,) for name in "abcd"])
