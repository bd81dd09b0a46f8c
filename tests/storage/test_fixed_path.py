import pytest
from pyspark.sql.functions import raise_error

from clickmill.storage.housekeeping import list_obsolete
from clickmill.storage.versions import (
    export_current,
    publish_at_fixed_path,
    publish_tables,
)
from tests.support import assert_rows


def test_fixed_path_contains_only_last_successful_publish(spark, tmp_path):
    target = str(tmp_path)
    for count in (3, 0, 1):
        publish_at_fixed_path(spark.range(count), target, "json")
        assert spark.read.json(f"{target}/current").count() == count
    with pytest.raises(Exception, match="stopped"):
        publish_at_fixed_path(
            spark.range(1).select(raise_error("stopped").cast("int")), target
        )
    assert_rows(spark.read.json(f"{target}/current"), [(0,)])
    assert list_obsolete(spark, target, spare_versions=0) == [
        f"{target}/earlier/v000001"
    ]


def test_export_current_writes_latest_version(spark, tmp_path):
    for count in (3, 2):
        publish_tables(spark, str(tmp_path), {"ids": spark.range(count)})
        export_current(spark, str(tmp_path), "ids")
    assert_rows(spark.read.parquet(str(tmp_path / "current")), [(0,), (1,)])
