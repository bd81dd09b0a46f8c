"""Skew-aware joins between facts and lookup tables of any size with one or a few rows per key.

A table whose measured size is small enough is broadcast. Larger tables use a salted join: the facts
of each hot key are split into salt buckets, and the key's lookup rows are replicated per bucket.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from clickmill.operators.sizing import Sized, materialize, measure
from clickmill.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_max_task_rows,
)
from clickmill.storage.workspace import cached, checkpoint

# Salt buckets hash to arbitrary partitions, so keep each one well below the task row limit.
_SALT_BUCKETS_PER_TASK = 16

# Sampling this many rows per salt bucket estimates a key's row count to within about 5%.
_PROBES_PER_SALT_BUCKET = 400

# Any key ranked below this by frequency accounts for under 0.01% of the facts.
_MAX_HOT_KEYS = 10_000

_log = logging.getLogger(__name__)


def lookup_join(
    facts: DataFrame,
    tables: Mapping[str, Sized],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join ``facts`` with each entry of ``tables``, a mapping of join key to lookup table.

    ``how`` is inner, left, left_semi or left_anti. Hot key detection for a large table needs an
    extra scan of the facts, so in that case facts that are ``costly`` to compute are checkpointed.
    """
    shuffle_keys = [key for key, table in tables.items() if not table.fits_broadcast]
    if shuffle_keys and costly:
        facts = checkpoint(facts)
    salting_by_key = {key: _Salting(facts, key) for key in shuffle_keys}
    for key, table in tables.items():
        if key in salting_by_key:
            facts = salting_by_key[key].join(
                salting_by_key[key].salted(facts), table.frame, how
            )
        else:
            facts = facts.join(table.hinted, key, how)
    return facts


@contextmanager
def narrowed(table: Sized, facts: DataFrame, key: str) -> Iterator[Sized]:
    """Prefilter a lookup table to the join keys of a small set of facts, such as a micro-batch.

    A table too large to broadcast is then scanned for those keys instead of being shuffled. The
    table is yielded unchanged if it can already be broadcast, or if the keys cannot.
    """
    fact_keys = None if table.fits_broadcast else measure(facts.select(key).distinct())
    if fact_keys is None or not fact_keys.fits_broadcast:
        yield table
    else:
        with cached(table.frame.join(fact_keys.hinted, key, "left_semi")) as matched_df:
            yield measure(matched_df)


class RepeatedLookup(AbstractContextManager):
    """Joins materialized facts with successive versions of a lookup table in an iterative job.

    When the first table is too large to broadcast, the facts are salted, partitioned and sorted
    by the join keys, then cached. Later joins shuffle only the lookup table.

    If a few keys account for most facts, as popular items do for ratings, their lookup rows are
    still broadcast. Those facts are not shuffled, so sums over them are combined map-side.
    """

    def __init__(self, facts: DataFrame, key: str):
        self._facts = facts
        self._key = key
        self._popular: Sized | None = None
        self._salting: _Salting | None = None
        self._placed: DataFrame | None = None

    def join(self, table: Sized) -> DataFrame:
        """Inner join the facts with the lookup table."""
        if table.fits_broadcast:
            return self._facts.join(table.hinted, self._key)
        if self._placed is None:
            self._place_facts(table)
        shuffle_joined_df = self._salting.join(self._placed, table.frame, "inner")
        if self._popular is None:
            return shuffle_joined_df
        frequent_rows = materialize(
            table.frame.join(self._popular.hinted, self._key, "left_semi")
        )
        return lookup_join(self._facts, {self._key: frequent_rows}).unionByName(
            shuffle_joined_df
        )

    def _place_facts(self, table: Sized) -> None:
        facts = self._facts
        spark = self._facts.sparkSession
        # Use only half of the broadcast threshold, since a later table may have wider rows.
        max_keys = get_broadcast_threshold(spark) * table.rows // (2 * table.bytes)
        self._popular = (
            _find_frequent_keys(facts, self._key, max_keys) if max_keys else None
        )
        if self._popular is not None:
            facts = lookup_join(facts, {self._key: self._popular}, "left_anti")
        self._salting = _Salting(facts, self._key)
        keys = self._salting.join_keys
        partitioned_df = self._salting.salted(facts).repartition(
            get_shuffle_partitions(spark), *keys
        )
        self._placed = partitioned_df.sortWithinPartitions(keys).persist()
        # The planner uses a cache's partitioning only after the cache is materialized.
        self._placed.count()

    def __exit__(self, *exc_info: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def _find_frequent_keys(facts: DataFrame, key: str, max_keys: int) -> Sized | None:
    """Return up to ``max_keys`` most frequent keys, or None if they cover at most half the facts.

    Keys are selected from a log2 histogram of their counts, which has fewer than 64 bins.
    """
    counts_df = checkpoint(facts.groupBy(key).count())
    log2_count = floor(log2("count"))
    histogram = counts_df.groupBy(log2_count).agg(count("*"), F.sum("count")).collect()
    selected_bins = []
    selected_rows = 0
    total_rows = 0
    for bin_id, num_keys, num_rows in sorted(histogram, reverse=True):
        max_keys -= num_keys
        total_rows += num_rows
        if max_keys >= 0:
            selected_bins.append(bin_id)
            selected_rows += num_rows
    if 2 * selected_rows <= total_rows:
        return None
    return materialize(counts_df.where(log2_count.isin(selected_bins)).select(key))


class _Salting:
    """A salting scheme that splits the hot keys of a fact table into salt buckets."""

    def __init__(self, facts: DataFrame, key: str):
        _log.info(
            "the table for %s is too large to broadcast; shuffling and salting instead",
            key,
        )
        self._hash = xxhash64(key).alias("_hash")
        self._pieces = _salt_bucket_count(facts.select(self._hash))
        self.join_keys = [key, "_salt"]

    def salted(self, facts: DataFrame) -> DataFrame:
        """Add a ``_salt`` column with each row's salt bucket."""
        # Hashing the partition id spreads even duplicate rows; every salt value joins correctly.
        salt = pmod(F.hash(spark_partition_id(), *facts.columns), self._pieces)
        return facts.select("*", self._hash).withColumn("_salt", salt).drop("_hash")

    def join(self, salted_df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join salted facts with the lookup table, replicating its rows for each salt bucket."""
        salts = explode(sequence(lit(0), self._pieces - 1))
        replicated_df = (
            table.select("*", self._hash).withColumn("_salt", salts).drop("_hash")
        )
        return salted_df.join(replicated_df, self.join_keys, how).drop("_salt")


def _salt_bucket_count(hashes_df: DataFrame) -> Column:
    """Build an expression for the number of salt buckets per ``_hash``.

    Counts are rounded up to powers of two so that few IN lists need to be checked. They only
    affect load balancing, never the join result, so they are estimated from a sample to avoid
    shuffling all the keys.
    """
    spark = hashes_df.sparkSession
    rows_per_bucket = max(1, get_max_task_rows(spark) // _SALT_BUCKETS_PER_TASK)
    samples_per_bucket = min(_PROBES_PER_SALT_BUCKET, rows_per_bucket)
    counts_df = (
        hashes_df.sample(samples_per_bucket / rows_per_bucket, seed=0)
        .groupBy("_hash")
        .count()
    )
    hot_keys_df = (
        counts_df.where(col("count") > samples_per_bucket)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    tiers_df = hot_keys_df.groupBy(ceil(log2(col("count") / samples_per_bucket))).agg(
        collect_list("_hash")
    )
    num_buckets = lit(1)
    max_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    for exponent, key_hashes in sorted(tiers_df.collect()):
        in_tier = expr(f"_hash IN ({', '.join(map(str, key_hashes))})")
        num_buckets = when(in_tier, min(2**exponent, max_buckets)).otherwise(
            num_buckets
        )
    return num_buckets
