from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from clickmill.storage.batches import (
    append_batch,
    append_partitioned_batch,
    read_batches,
)
from clickmill.storage.versions import (
    publish_tables,
    read_published_table,
    write_tables,
)
from clickmill.storage.workspace import get_shared_folder
from tests.support import assert_rows


def test_new_version_supersedes_previous_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for row_count in (1, 2):
        publish_tables(spark, str(tmp_path), {"ids": spark.range(row_count)})
    assert_rows(read_published_table(spark, str(tmp_path), "ids"), [(0,), (1,)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        "v000001",
        "v000002",
    }


def test_publish_is_atomic_across_tables(spark, tmp_path):
    publish_tables(spark, str(tmp_path), {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        publish_tables(spark, str(tmp_path), {"a": spark.range(5), "b": failing_df})
    assert_rows(read_published_table(spark, str(tmp_path), "a"), [(0,)])


def test_write_tables_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_tables(spark, str(tmp_path), {"ids": spark.range(1)})


def test_replayed_batches_and_uncommitted_writes_add_no_rows(spark, tmp_path):
    spark.range(100, 103).write.parquet(str(tmp_path / "_pending-abandoned"))
    for batch_id in (0, 1, 1):
        append_batch(spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id)
    assert_rows(
        read_batches(spark, str(tmp_path), "batch_id int, id bigint"), [(0, 0), (1, 1)]
    )


def test_replay_completes_partially_committed_partitioned_batch(spark, tmp_path):
    df = spark.range(4).withColumn("parity", col("id") % 2)
    append_partitioned_batch(df.where("parity = 0"), str(tmp_path), 0, "parity")
    append_partitioned_batch(df, str(tmp_path), 0, "parity")
    assert_rows(
        read_batches(spark, str(tmp_path), "id bigint"), [(0,), (1,), (2,), (3,)]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"parity=0", "parity=1"}


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, folders=[])
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.folders == ["hdfs:///shared"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))
