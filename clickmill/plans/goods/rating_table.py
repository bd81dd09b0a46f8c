"""Incrementally upsert each day's newly received clicks into a rating table.

A day may be incomplete when it is read, so each run closes a *period* of that day at the latest
click it saw, and each pair's row stores its click count per period. When new files contain clicks
for a day, that day is recounted and the maximum count per period is kept. This avoids losing or
double-counting clicks, whether the source appends to, overwrites or backfills the day's data.

The table's deliveries record each period as ``<run>@<end>`` and each day in a file as
``<file>#<day>``, so recounting a day skips files that only contain other days.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    raise_error,
    size,
    sort_array,
    split_part,
    struct,
)

from clickmill.operators.deliveries import (
    FILE_VERSION,
    file_version_filter,
    merge_deliveries,
    find_unread_files,
)
from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import Sized, materialize
from clickmill.plans.goods.clicks import PAIR_KEYS, usable_clicks
from clickmill.sources.documents import is_document_store, read_event_documents
from clickmill.storage.upserts import UpsertTable
from clickmill.storage.workspace import checkpoint

_SCHEMA = (
    "user_code string, item_code string, rating bigint, deliveries bigint, "
    "last_event_time timestamp_ntz, periods array<struct<until: timestamp_ntz, clicks: bigint>>"
)


def _merge(rows: DataFrame) -> DataFrame:
    periods = coalesce(
        "periods", raise_error("a table without periods must be built anew")
    )
    pairs = rows.groupBy(*PAIR_KEYS).agg(
        F.max("last_event_time").alias("last_event_time"),
        sort_array(flatten(collect_list(periods))).alias("counts"),
    )
    max_per_period = F.filter(
        "counts", lambda period, i: ~period.until.eqNullSafe(get("counts", i + 1).until)
    )
    click_count = aggregate(
        "periods.clicks", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    day_count = size(array_distinct(col("periods.until").cast("array<date>"))).cast(
        "bigint"
    )
    return pairs.withColumn("periods", max_per_period).select(
        *PAIR_KEYS,
        click_count.alias("rating"),
        day_count.alias("deliveries"),
        "last_event_time",
        "periods",
    )


def daily_rating_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each pair's click count, number of active days and latest click time."""
    return UpsertTable(spark, path, _SCHEMA, _merge)


def merge_daily_clicks(
    spark: SparkSession,
    source: str,
    target: str,
    before: str | None = None,
    steps: int = 2,
) -> DataFrame:
    """Upsert the clicks received so far into the rating table.

    Only days affected by new or changed files are counted; a document store has no files and is
    scanned in full. Days on or after ``before`` are deferred to a later run. A backlog is merged
    in ``steps`` upserts.
    """
    table = daily_rating_table(spark, target)
    is_due = (
        lit(True)
        if before is None
        else _to_day("received_at") < lit(before).cast("date")
    )

    def read_clicks(file_filter: Column | None = None) -> DataFrame:
        return usable_clicks(read_event_documents(spark, source, file_filter))

    if is_document_store(source):
        days = _resolve_period_ends(table, read_clicks().where(is_due))
        merge_deliveries(
            table, _count_clicks_by_period(read_clicks(), days, uuid.uuid4().hex), steps
        )
    elif (files := find_unread_files(table, source)).versions:
        file = expr(FILE_VERSION).cast("string").alias("file")
        file_days = read_clicks(file_version_filter(files.versions)).groupBy(
            file, _to_day("received_at")
        )
        file_days = checkpoint(file_days.agg(F.max("received_at").alias("received_at")))
        days = _resolve_period_ends(table, file_days.where(is_due))
        clicks = read_clicks(
            file_version_filter([*files.versions, *_find_processed_files(table, days)])
        )

        completed_files = files.receipts.subtract(
            file_days.where(~is_due).select("file")
        )
        receipts = completed_files.union(
            file_days.where(is_due).select(concat_ws("#", "file", "day"))
        )
        merge_deliveries(
            table, _count_clicks_by_period(clicks, days, files.tag), steps, receipts
        )
    return table.read().drop("periods")


def _to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date").alias("day")


def _resolve_period_ends(table: UpsertTable, incoming: DataFrame) -> Sized:
    """Return the period ``ends`` for each ``day`` of incoming clicks, adding a period if needed."""
    period_end = split_part("delivery", lit("@"), lit(2)).try_cast("timestamp_ntz")
    recorded_ends = table.applied_deliveries().select(period_end.alias("until"))
    ends_by_day = recorded_ends.groupBy(_to_day("until")).agg(
        collect_set("until").alias("ends")
    )
    days = incoming.groupBy(_to_day("received_at")).agg(
        F.max("received_at").alias("last")
    )
    latest_end = array(greatest("last", array_max("ends")))
    ends = coalesce(array_union("ends", latest_end), latest_end)
    return materialize(
        days.join(ends_by_day, "day", "left").select("day", ends.alias("ends"))
    )


def _find_processed_files(table: UpsertTable, days: Sized) -> list[str]:
    """Return the previously processed file versions that contain clicks for the given days."""
    file, day = (split_part("delivery", lit("#"), lit(part)) for part in (1, 2))
    file_days = table.applied_deliveries().select(
        file.alias("file"), day.try_cast("date").alias("day")
    )
    return [
        row.file
        for row in file_days.join(days.hinted, "day")
        .select("file")
        .distinct()
        .collect()
    ]


def _count_clicks_by_period(clicks: DataFrame, days: Sized, run_id: str) -> DataFrame:
    clicks_with_ends = lookup_join(
        clicks.select("*", _to_day("received_at")), {"day": days}
    )
    period_end = array_min(F.filter("ends", lambda end: end >= col("received_at")))
    counts = (
        clicks_with_ends.withColumn("until", period_end)
        .where(isnotnull("until"))
        .groupBy(*PAIR_KEYS, "until")
        .agg(
            F.max("event_time").alias("last_event_time"),
            array(struct("until", count("*").alias("clicks"))).alias("periods"),
        )
    )
    return counts.withColumn("delivery", concat_ws("@", lit(run_id), "until")).drop(
        "until"
    )
