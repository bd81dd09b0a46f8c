import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, inline, lit

from clickmill.operators import cooccurrence
from clickmill.operators.components import connected_components
from clickmill.operators.cooccurrence import top_cooccurrences
from clickmill.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, session_settings
from clickmill.sources.tables import create_local_dataframe
from tests.support import assert_rows, find_connected_components, get_physical_plan

PLAN_CONFIGS = {"roomy": {}, "tight": {BROADCAST_BYTES_KEY: 0, TASK_ROWS_KEY: 256}}


@pytest.fixture(params=PLAN_CONFIGS)
def each_setting(spark, request):
    with session_settings(spark, PLAN_CONFIGS[request.param]):
        yield


@pytest.mark.usefixtures("each_setting")
def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(3000), 3000)),
        *((-1, -leaf) for leaf in range(1, 2000)),
        *(
            (rng.randrange(10_000, 11_000), rng.randrange(10_000, 11_000))
            for _ in range(500)
        ),
    ]
    nodes_by_component = defaultdict(set)
    labels = connected_components(
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    )
    for node, component in labels.frame.collect():
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def brute_force_cooccurrences(memberships, limit):
    members_by_group = defaultdict(list)
    cooccurrence_counts = defaultdict(Counter)
    for group, member in memberships:
        members_by_group[group].append(member)
    for members in members_by_group.values():
        for member, neighbor in permutations(members, 2):
            cooccurrence_counts[member][neighbor] += 1
    for member, counts in cooccurrence_counts.items():
        top_neighbors = sorted(
            counts, key=lambda neighbor: (-counts[neighbor], neighbor)
        )[:limit]
        yield from (
            (member, other, counts[other], rank)
            for rank, other in enumerate(top_neighbors, 1)
        )


@pytest.mark.usefixtures("each_setting")
@pytest.mark.parametrize("wide_groups", [0, 3, 80])
def test_cooccurrences_match_brute_force(spark, wide_groups):
    rng = random.Random(wide_groups)
    group_sizes = [rng.randint(1, 6) for _ in range(300)] + [
        rng.randint(9, 40) for _ in range(wide_groups)
    ]
    memberships = {
        (f"g{i}", m)
        for i, size in enumerate(group_sizes)
        for m in rng.sample(range(400), size)
    }
    memberships |= {(f"g{i}", 17) for i in range(0, len(group_sizes), 2)} | {
        ("alone", 999)
    }
    actual_df = top_cooccurrences(
        create_local_dataframe(spark, list(memberships), "group string, member bigint"),
        5,
    )
    assert_rows(actual_df, brute_force_cooccurrences(memberships, 5))


def test_groups_containing_every_member_avoid_pair_explosion(spark):
    members_df = spark.range(200_000).toDF("member")
    memberships_df = members_df.select(
        explode(lit(["crawler", "other crawler"])).alias("group"), "member"
    )
    actual_df = (
        top_cooccurrences(memberships_df, 2).groupBy("neighbor", "shared").count()
    )
    assert_rows(actual_df, [(0, 2, 199_999), (1, 2, 199_999), (2, 2, 2)])


def test_member_list_is_shuffled_once_per_task_regardless_of_stripe_count(
    spark, monkeypatch
):
    shuffle_stats = []
    original_by_stripe = cooccurrence._by_stripe

    def spy_by_stripe(partitioned_df):
        shuffle_stats.append(
            partitioned_df.agg(F.sum(F.size("others")), count_distinct("task")).first()
        )
        return original_by_stripe(partitioned_df)

    monkeypatch.setattr(cooccurrence, "_by_stripe", spy_by_stripe)
    memberships_df = spark.range(80_000).selectExpr(
        "id div 200 AS `group`", "id * 7 % 5003 AS member"
    )
    with session_settings(spark, {TASK_ROWS_KEY: 160_000}):
        plan = get_physical_plan(top_cooccurrences(memberships_df, 3))
    ((shuffled_entries, task_count),) = shuffle_stats
    assert (
        shuffled_entries <= 80_000 * task_count
        and task_count <= 2 * spark.sparkContext.defaultParallelism
    )
    assert not re.search("Exchange.*stripe", plan)


def test_member_lists_are_aggregated_once_and_shuffled_as_id_arrays(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    shuffled_dfs = []
    original_repartition = dataframe_cls.repartitionById

    def spy_repartition(df, *args):
        shuffled_dfs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionById", spy_repartition)
    memberships_df = spark.range(2000).selectExpr(
        "id div 4 AS `group`", "if(id % 4 = 0, 0, id) AS member"
    )
    with session_settings(spark, {TASK_ROWS_KEY: 256}):
        plan = get_physical_plan(top_cooccurrences(memberships_df, 3))
    assert plan.count("Exchange hashpartitioning(group") == 1
    (shuffle_input_df,) = shuffled_dfs
    assert dict(shuffle_input_df.dtypes)["others"] == "array<bigint>"
    assert shuffle_input_df.where(F.size("signatures") > 0).isEmpty()
    # Only the member that belongs to all 500 groups needs a "guests" entry alongside the ID arrays.
    assert_rows(
        shuffle_input_df.select(inline("guests")).groupBy("member").count(), [(0, 500)]
    )


@pytest.mark.parametrize("wide_groups", [63, 64])
def test_cooccurrences_at_wide_group_threshold_and_bitmask_limit(spark, wide_groups):
    rng = random.Random(wide_groups)
    # At 256 rows per task, groups with nine or more members are treated as wide.
    group_sizes = [2, 8] * 40 + [9] * wide_groups
    memberships = [
        (group, member)
        for group, size in enumerate(group_sizes)
        for member in [-(2**40), *rng.sample(range(500), size - 1)]
    ]
    memberships += [(-1, 1000), (-1, 1001), (-2, 1000), (-2, 1001), (-2, -(2**40))]
    with session_settings(spark, {TASK_ROWS_KEY: 256}):
        actual_df = top_cooccurrences(
            create_local_dataframe(spark, memberships, "group int, member bigint"), 5
        )
        assert_rows(actual_df, brute_force_cooccurrences(memberships, 5))


@pytest.mark.usefixtures("each_setting")
def test_cooccurrences_skip_null_keys_and_count_duplicate_memberships(spark):
    memberships = [
        ("", 1),
        ("", 1),
        ("", 2),
        ("a", 2),
        ("a", 3),
        ("a", None),
        (None, 1),
        (None, 3),
    ]
    memberships += [("b", 4), ("b", None), ("c", 5), ("c", 5)]
    actual_df = top_cooccurrences(
        create_local_dataframe(spark, memberships, "group string, member bigint"), 5
    )
    assert_rows(actual_df, [(1, 2, 2, 1), (2, 1, 2, 1), (2, 3, 1, 2), (3, 2, 1, 1)])
