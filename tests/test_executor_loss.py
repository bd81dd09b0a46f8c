"""Query results are unaffected by executor loss after each checkpoint."""

import pytest

from clickmill.plans.census import queries as census
from clickmill.plans.goods import queries as goods
from clickmill.plans.movies import queries as movies
from clickmill.plans.points import queries as points
from clickmill.plans.serving import queries as serving
from tests.support import assert_same_rows
from tests.test_queries_match_sql import query_name

CHECKPOINTED_QUERIES = [
    goods.click_ratings,
    goods.click_islands,
    serving.unseen_goods,
    movies.bias_model,
    census.slot_dictionary,
    points.model_quality,
]


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks; in local mode the driver is the only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("query", CHECKPOINTED_QUERIES, ids=query_name)
def test_result_is_unchanged_after_executor_loss(spark, small_dir, monkeypatch, query):
    baseline_df = query(spark, small_dir)
    expected = baseline_df.toArrow()
    original_checkpoint = type(baseline_df).checkpoint
    executor_losses = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        executor_losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(query(spark, small_dir), expected)
    assert executor_losses


def test_simulated_executor_loss_forces_recomputation(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    df = (
        spark.range(10)
        .mapInArrow(count_rows, "id bigint")
        .repartition(2, "id")
        .persist()
    )
    df.collect()
    simulate_executor_loss(spark)
    df.collect()
    df.unpersist()
    assert rows_processed.value == 20
