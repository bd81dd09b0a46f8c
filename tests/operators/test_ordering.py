import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from clickmill.operators.ordering import number_rows, with_exclusive_prefix_sum
from clickmill.operators.ranking import top_n_overall, top_n_per_group
from clickmill.operators.roc import roc_area
from clickmill.sources.tables import create_local_dataframe
from tests.support import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("nothing_fits")


def test_rows_are_numbered_in_code_point_order_across_partitions(spark):
    codes = ["", " ", "Z", "a", "é", "～", "🙂", *map(str, range(3000))]
    numbered = number_rows(
        create_local_dataframe(spark, list(zip(codes)), "code string"),
        ["code"],
        "id",
        5,
    )
    assert numbered.rows == len(codes)
    assert numbered.frame.select(spark_partition_id()).distinct().count() > 1
    assert_rows(numbered.frame, [(code, i) for i, code in enumerate(sorted(codes), 5)])


def test_exclusive_prefix_sum_spans_partitions(spark):
    df = spark.range(1000).withColumn("n", col("id") % 7)
    actual_df = with_exclusive_prefix_sum(df, ["id"], "n", "before").select(
        "id", "before"
    )
    assert_rows(
        actual_df, zip(range(1000), accumulate((i % 7 for i in range(1000)), initial=0))
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])


def test_top_n_overall_avoids_global_sort(spark):
    top_df = top_n_overall(spark.range(1000), [desc("id")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert_rows(top_df, [(999, 1), (998, 2)])


def test_roc_area_matches_pairwise_auc(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("abc"), rng.randrange(2), rng.randrange(40) / 4) for _ in range(600)
    ]

    def compute_pairwise_auc(group):
        positives, negatives = (
            [z for g, y, z in rows if (g, y) == (group, label)] for label in (1, 0)
        )
        u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        return u_statistic / len(positives) / len(negatives)

    df = create_local_dataframe(
        spark, [*rows, ("b-", 0, 1.0), ("b+", 1, 1.0)], "g string, y int, z double"
    )
    expected = [(group, compute_pairwise_auc(group)) for group in "abc"] + [
        ("b-", None),
        ("b+", None),
    ]
    assert_rows(roc_area(df, "g", "y", "z"), expected)
