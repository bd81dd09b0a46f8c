from clickmill.operators.sizing import measure
from clickmill.storage.folders import exists
from clickmill.storage.scratch import ScratchTables


def test_scratch_table_is_deleted_on_context_exit(spark):
    with ScratchTables(spark) as scratch:
        scratch_df = scratch.write(spark.range(5).repartition(2))
        files = scratch_df.inputFiles()
        assert scratch_df.count() == 5
    assert files and not any(exists(spark, file) for file in files)


def test_table_size_includes_nested_array_elements(spark):
    df = spark.sql(
        "SELECT array_repeat(struct(1, array(repeat('x', 100))), 10) AS entries"
    )
    assert 1000 < measure(df).bytes < 1500
