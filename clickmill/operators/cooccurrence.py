"""Exact top-N co-occurrence: for each member, the members it shares the most groups with.

A self-join on group would produce n * n rows for a group of n members. Instead:

* Members are hash-partitioned into stripes of roughly equal cost. Each stripe takes the member
  lists of its members' groups, counts pairs as a sparse matrix product and emits only each
  member's top neighbours.
* A task processes many stripes but receives each list once, so shuffle volume scales with cluster
  size rather than with the number of stripes.
* Lists are shuffled as plain ids, and each task identifies its assigned members by hash.
* A member too costly for one stripe is salted across several, and its partial counts are summed.
  The salt is called a lane.
* The widest groups are never expanded into pairs. Each becomes one bit in its members' signature
  bitmask, and the popcount of two signatures' AND gives the number of these groups they share.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clickmill.operators.arrays import flatten, lengths, positions_in_runs
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ranking import top_n_overall, top_n_per_group
from clickmill.operators.search import top_scores
from clickmill.operators.sizing import Sized, materialize, size_aggregates
from clickmill.session import get_max_task_rows
from clickmill.storage.workspace import checkpoint, checkpoint_with_aggregates

_SIGNATURE_BITS = 63
_TASKS_PER_CORE = 2
_COUNTS_SCHEMA = "member bigint, neighbor bigint, narrow bigint, wide bigint"


def top_cooccurrences(links: DataFrame, limit: int) -> DataFrame:
    """Return each member's top neighbours as ``member``, ``neighbor``, ``shared`` and ``rank``.

    ``links`` must hold distinct ``group``-``member`` pairs with bigint members. Ties are broken by
    the smaller neighbour id.
    """
    spark = links.sparkSession
    pairs_per_stripe = get_max_task_rows(spark)
    # A group is wide if its pairs alone would fill a quarter of a stripe.
    max_narrow_size = max(1, math.isqrt(pairs_per_stripe) // 2)
    links, bit_count = _with_size_and_bit(links, max_narrow_size)

    is_narrow = col("bit").isNull() & (col("size") > 1)
    member_stats = links.groupBy("member").agg(
        coalesce(bit_or("bit"), lit(0)).alias("signature"),
        F.sum(when(is_narrow, col("size")).otherwise(0)).alias("work"),
    )
    checkpointed, (total_pairs, *size_stats) = checkpoint_with_aggregates(
        member_stats, F.sum("work"), *size_aggregates(member_stats.schema)
    )
    members = Sized(checkpointed, *size_stats)

    num_stripes = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_pairs / pairs_per_stripe)
    )
    num_salts = ceil(col("work") / max(1, pairs_per_stripe // 4))
    narrow_links = lookup_join(links.where(is_narrow), {"member": members}).withColumn(
        "lanes", num_salts
    )
    num_tasks = min(
        num_stripes, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    task_lists = _partition_group_lists(
        narrow_links.where(col("size") <= max_narrow_size), num_tasks, num_stripes
    )
    # A wide group can lack a bit only if all signature bits are in use.
    if bit_count == _SIGNATURE_BITS:
        overflow = narrow_links.where(col("size") > max_narrow_size)
        task_lists = task_lists.unionByName(
            _partition_group_chunks(overflow, num_tasks, num_stripes, max_narrow_size)
        )
    assigned = _with_assigned_members(
        task_lists.repartitionById(num_tasks, "task"), num_tasks, num_stripes
    )
    counts = (
        _by_stripe(assigned)
        .groupBy("task", "stripe")
        .applyInArrow(lambda stripe: _count_stripe(stripe, limit), _COUNTS_SCHEMA)
    )
    if bit_count:
        counts = counts.unionByName(
            _top_neighbours_by_signature(members, bit_count, limit)
        )
    totals = counts.groupBy("member", "neighbor").agg(
        (F.sum("narrow") + F.max("wide")).alias("shared")
    )
    return top_n_per_group(totals, ["member"], [desc("shared"), "neighbor"], limit)


def _with_size_and_bit(links: DataFrame, max_narrow_size: int) -> tuple[DataFrame, int]:
    """Add each group's ``size`` and, for the widest groups, a signature ``bit``.

    Returns the checkpointed links and the number of bits used. Wide groups without a bit are
    later expanded into pairs in chunks.
    """
    sizes = materialize(links.groupBy("group").agg(count("*").alias("size")))
    wide_groups = sizes.frame.where(col("size") > max_narrow_size)
    widest = top_n_overall(wide_groups, [desc("size"), "group"], _SIGNATURE_BITS)
    bits = materialize(
        widest.select("group", expr("shiftleft(1L, rank - 1)").alias("bit"))
    )
    return (
        checkpoint(
            lookup_join(lookup_join(links, {"group": sizes}), {"group": bits}, "left")
        ),
        bits.rows,
    )


def _stripe_id(member: Column, lane: Column, num_stripes: int) -> Column:
    """Hash a member and its salt (``lane``) to a stripe. Unsplit members always use lane 0."""
    return pmod(xxhash64(member, lane.cast("bigint")), num_stripes)


def _task_id(stripe: Column, num_tasks: int) -> Column:
    return (stripe % num_tasks).cast("int")


def _member_entry(
    member: Column, signature: Column, split: Column, stripe: Column
) -> Column:
    """Build a member-to-stripe assignment struct. A descending sort puts split members first."""
    fields = {
        "split": split,
        "member": member,
        "signature": signature,
        "stripe": stripe,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _ids_and_signatures(entries: Column) -> tuple[Column, Column]:
    """Extract the member ids as ``others``, and their ``signatures`` (empty if all are 0)."""
    # Use an empty array: Spark is very slow to write long runs of null lists to Arrow.
    signatures = when(array_max(entries.signature) > 0, entries.signature).otherwise(
        array()
    )
    return entries.member.alias("others"), signatures.alias("signatures")


def _partition_group_lists(
    links: DataFrame, num_tasks: int, num_stripes: int
) -> DataFrame:
    """Return one row per group and task that is assigned any of the group's members.

    A split member's stripe cannot be derived from its id alone. Split members are the first
    ``placed`` entries of the list, and each is assigned to its task explicitly in ``guests``.
    """

    def assign_stripe(entry: Column) -> Column:
        stripe = _stripe_id(
            entry.member, pmod(xxhash64("group"), entry.lanes), num_stripes
        )
        return _member_entry(entry.member, entry.signature, entry.lanes > 1, stripe)

    entries = collect_list(struct("member", "signature", "lanes"))
    assignments = sort_array(transform(entries, assign_stripe), asc=False).alias(
        "visitors"
    )
    member_lists = (
        links.groupBy("group")
        .agg(assignments)
        .select(
            transform(
                "visitors.stripe", lambda stripe: _task_id(stripe, num_tasks)
            ).alias("tasks"),
            F.filter("visitors", lambda entry: entry.split).alias("split"),
            *_ids_and_signatures(col("visitors")),
        )
    )
    split_members = F.filter(
        "split", lambda entry: _task_id(entry.stripe, num_tasks) == col("task")
    )
    return member_lists.withColumn("task", explode(array_distinct("tasks"))).select(
        "task",
        size("split").alias("placed"),
        split_members.alias("guests"),
        "signatures",
        "others",
    )


def _partition_group_chunks(
    links: DataFrame, num_tasks: int, num_stripes: int, chunk_size: int
) -> DataFrame:
    """Return one row per task and chunk for groups that are too wide for a single list.

    Members must also be paired with chunks they are not in, so all are assigned in ``guests``.
    """
    num_chunks = ceil(col("size") / chunk_size)
    member_lists = (
        links.groupBy("group", pmod(xxhash64("member"), num_chunks).alias("piece"))
        .agg(collect_list(struct("member", "signature")).alias("entries"))
        .select("group", "piece", *_ids_and_signatures(col("entries")))
    )
    stripe = _stripe_id(
        col("member"), pmod(xxhash64("group", "piece"), "lanes"), num_stripes
    )
    entry = _member_entry(col("member"), col("signature"), col("lanes") > 1, stripe)
    assignments = (
        links.withColumn("piece", explode(sequence(lit(0), num_chunks - 1)))
        .groupBy("group", "piece", _task_id(stripe, num_tasks).alias("task"))
        .agg(collect_list(entry).alias("guests"))
    )
    return assignments.join(member_lists, ["group", "piece"]).select(
        "task", size("others").alias("placed"), "guests", "signatures", "others"
    )


def _with_assigned_members(
    dealt: DataFrame, num_tasks: int, num_stripes: int
) -> DataFrame:
    """Add ``own``: the task's explicitly assigned members plus unassigned ones that hash to it."""

    def assign_by_hash(member: Column, index: Column) -> Column:
        stripe = _stripe_id(member, lit(0), num_stripes)
        signature = coalesce(get("signatures", index), lit(0))
        is_local = (index >= col("placed")) & (
            _task_id(stripe, num_tasks) == col("task")
        )
        return when(is_local, _member_entry(member, signature, lit(False), stripe))

    hash_assignments = array_compact(transform("others", assign_by_hash))
    return dealt.withColumn("own", concat("guests", hash_assignments))


def _by_stripe(dealt: DataFrame) -> DataFrame:
    """Explode each task's lists to one row per stripe, with its members and their neighbours."""
    exploded = dealt.withColumn("stripe", explode(array_distinct("own.stripe")))
    stripe_members = F.filter("own", lambda member: member.stripe == col("stripe"))
    return exploded.withColumn("own", stripe_members).select(
        "task",
        "stripe",
        col("own.member").alias("members"),
        col("own.signature").alias("member_signatures"),
        col("own.split").alias("split"),
        col("others").alias("neighbors"),
        col("signatures").alias("neighbor_signatures"),
    )


def _count_stripe(stripe: pa.Table, limit: int) -> pa.Table:
    """Count a stripe's pairs, keeping the top ``limit`` per unsplit member and all for the rest."""

    def index_by_code(codes: np.ndarray, column: str) -> np.ndarray:
        values = flatten(stripe[column])
        lookup = np.empty(codes.max() + 1, values.dtype)
        lookup[codes] = values
        return lookup

    member_codes, members = pd.factorize(flatten(stripe["members"]))
    neighbor_codes, neighbors = pd.factorize(flatten(stripe["neighbors"]), sort=True)
    # Each input row adds 1 to every cell in the cross product of its members and neighbours.
    member_counts = lengths(stripe["members"])
    neighbor_counts = lengths(stripe["neighbors"])
    run_lengths = np.repeat(neighbor_counts, member_counts)
    run_starts = np.repeat(np.cumsum(neighbor_counts) - neighbor_counts, member_counts)
    cells = np.repeat(member_codes * len(neighbors), run_lengths)
    cells += neighbor_codes[
        np.repeat(run_starts, run_lengths) + positions_in_runs(run_lengths)
    ]
    cells, narrow_counts = np.unique(cells, return_counts=True)
    rows, columns = np.divmod(cells, len(neighbors))
    not_self = members[rows] != neighbors[columns]
    rows = rows[not_self]
    columns = columns[not_self]
    narrow_counts = narrow_counts[not_self]

    has_signatures = np.repeat(
        lengths(stripe["neighbor_signatures"]) > 0, neighbor_counts
    )
    neighbor_signatures = np.zeros(len(neighbors), np.int64)
    neighbor_signatures[neighbor_codes[has_signatures]] = flatten(
        stripe["neighbor_signatures"]
    )
    wide_counts = np.bitwise_count(
        index_by_code(member_codes, "member_signatures")[rows]
        & neighbor_signatures[columns]
    ).astype(np.int64)
    # Cells are already sorted by member and neighbour, and a stable sort keeps ties in that order.
    order = np.lexsort((-(narrow_counts + wide_counts), rows))
    is_top_n = positions_in_runs(np.bincount(rows)) < limit
    selected = order[is_top_n | index_by_code(member_codes, "split")[rows]]
    return pa.table(
        {
            "member": members[rows[selected]],
            "neighbor": neighbors[columns[selected]],
            "narrow": narrow_counts[selected],
            "wide": wide_counts[selected],
        }
    )


def _top_neighbours_by_signature(
    members: Sized, bit_count: int, limit: int
) -> DataFrame:
    """Return each member's top neighbours, counting only the wide groups in its signature.

    This is the only source of candidates that share no narrow group. Members with the same
    signature have the same candidates, and only the smallest ids per signature can be candidates.
    """
    wide_members = members.frame.where(col("signature") != 0)
    bits = (getbit("signature", lit(bit)).cast("float") for bit in range(bit_count))
    features = array(*bits).alias("features")
    # Fetch one extra, since a member may match itself.
    candidates = checkpoint(
        top_n_per_group(wide_members, ["signature"], ["member"], limit + 1)
    )
    hits = top_scores(
        materialize(candidates.where(col("rank") == 1).select("signature", features)),
        materialize(candidates.select(col("member").alias("neighbor"), features)),
        limit + 1,
    )
    hit = struct("neighbor", col("score").cast("bigint").alias("wide"))
    positive_hits = hits.where(col("score") > 0)
    hits_by_signature = positive_hits.groupBy("signature").agg(
        collect_list(hit).alias("hits")
    )
    return (
        lookup_join(wide_members, {"signature": materialize(hits_by_signature)})
        .select("member", inline("hits"), lit(0).cast("bigint").alias("narrow"))
        .where(col("member") != col("neighbor"))
    )
