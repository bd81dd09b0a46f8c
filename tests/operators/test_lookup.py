import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    repeat,
    spark_partition_id,
    when,
)

from clickmill.operators.lookup import RepeatedLookup, lookup_join, narrowed
from clickmill.operators.sizing import materialize, measure
from clickmill.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, session_settings
from clickmill.storage.workspace import checkpoint
from tests.support import assert_rows, assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows share one key; some keys are null or unmatched."""
    join_key = when(col("id") % 2 == 0, 7).when(col("id") % 11 != 0, col("id") % 1000)
    return spark.range(20_000, numPartitions=64).select(join_key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(900).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(facts, names, how):
    joined_df = lookup_join(facts, {"key": measure(names)}, how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts.join(names, "key", how).toArrow())


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("scale", [1, 50], ids=["counted", "estimated"])
def test_hot_key_is_spread_across_partitions(spark, facts, names, scale):
    facts = facts.select(explode(array_repeat("key", scale)).alias("key"))
    with session_settings(spark, {TASK_ROWS_KEY: 4000 * scale}):
        hot_key_df = lookup_join(facts, {"key": measure(names)}).where("name = '7'")
    partition_sizes = [
        row[1] for row in hot_key_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.usefixtures("nothing_fits")
def test_costly_facts_are_computed_once(spark, facts, names):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    instrumented_df = facts.coalesce(2).mapInArrow(count_rows, facts.schema)
    assert (
        lookup_join(
            instrumented_df, {"key": measure(names)}, "left", costly=True
        ).count()
        == rows_computed.value
    )


@pytest.mark.usefixtures("nothing_fits")
def test_repeated_lookup_shuffles_only_lookup_table(facts, names):
    with RepeatedLookup(facts, "key") as lookup:
        for lookup_df in (names, names.where("key % 2 = 1")):
            joined_df = lookup.join(measure(lookup_df))
            assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
            assert_same_rows(joined_df, facts.join(lookup_df, "key").toArrow())
    assert "InMemory" not in get_physical_plan(joined_df.select("*"))


@pytest.mark.usefixtures("nothing_fits")
def test_hot_key_rows_stay_in_original_partitions(spark, facts, names):
    facts = checkpoint(facts.coalesce(4).withColumn("home", spark_partition_id()))
    with session_settings(spark, {BROADCAST_BYTES_KEY: 1000}), RepeatedLookup(
        facts, "key"
    ) as lookup:
        for lookup_df in (names.where("key != 7"), names.union(names), names):
            joined_df = lookup.join(measure(lookup_df))
            assert_same_rows(joined_df, facts.join(lookup_df, "key").toArrow())
        hot_key_df = joined_df.withColumn("place", spark_partition_id()).where(
            "key = 7"
        )
        assert_rows(
            hot_key_df.select("home", "place").distinct(), [(i, i) for i in range(4)]
        )


@pytest.mark.usefixtures("nothing_fits")
def test_repeated_lookup_skips_broadcast_without_skew(spark, facts, names):
    facts = facts.where("key != 7")
    with session_settings(spark, {BROADCAST_BYTES_KEY: 1000}), RepeatedLookup(
        facts, "key"
    ) as lookup:
        assert "Broadcast" not in get_physical_plan(lookup.join(measure(names)))


def test_large_lookup_table_is_pruned_and_broadcast_for_small_fact_table(
    spark, facts, names
):
    small_facts_df = facts.where("key < 20 OR key > 990 OR key IS NULL")
    settings = {BROADCAST_BYTES_KEY: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, settings), narrowed(
        measure(names), small_facts_df, "key"
    ) as pruned_lookup:
        joined_df = lookup_join(small_facts_df, {"key": pruned_lookup}, "left")
        assert "SortMergeJoin" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df, small_facts_df.join(names, "key", "left").toArrow())


def test_broadcasting_depends_on_measured_bytes(spark, facts, names):
    long_names_df = names.withColumn("name", repeat("name", 1000))
    settings = {
        BROADCAST_BYTES_KEY: 100_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        assert "Broadcast" in get_physical_plan(
            lookup_join(facts, {"key": measure(names)})
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, {"key": measure(long_names_df)})
        )


@pytest.mark.parametrize("condition", ["key >= 0", "key < 0", "false"])
def test_materialize_and_measure_report_same_size(names, condition):
    df = names.where(condition).distinct()
    materialized = materialize(df)
    measured = measure(df)
    assert (materialized.rows, materialized.bytes) == (df.count(), measured.bytes)
