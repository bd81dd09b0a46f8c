"""Mix the sources of a corpus to target weights, without sorting the documents.

A source whose target is 1.4 times its size contributes every document once, plus a second copy of
those whose hash is below a threshold. The threshold comes from a histogram of tokens by hash
bucket. Only the bucket in which the target is reached is split further, until it holds a single
document. A larger budget has a larger threshold, so each mix contains every smaller one.

Everything uses the DataFrame API. Histograms are partially aggregated before the shuffle, so a huge
source causes no skew. The sources table is never collected, so it scales to one source per web host.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickmill.functions.columns import sum_where
from clickmill.functions.splits import DEFAULT_SEED
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordering import number_rows
from clickmill.operators.sizing import Sized, materialize
from clickmill.storage.workspace import checkpoint

# Weights by source name, or a sequence of weights that is cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling quotas for each budget.

    ``quotas`` has one row per ``source_key`` and ``budget``, with the ``source_size``, its
    ``target``, the number of full ``epochs`` and the hash ``threshold`` for an extra copy.
    """

    quotas: Sized
    budgets: tuple[float, ...]
    seed: int


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    seed: int = DEFAULT_SEED,
) -> MixPlan:
    """Plan one mix per budget, where a budget is a multiple of the documents' total ``size``.

    Each budget is split across sources by weight. Targets are capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources. A source's sampled size
    differs from its target by at most half a document.

    Sources are sorted by code point, with null as a separate source that sorts last. A source
    missing from a weight mapping gets weight 0. A null size counts as 0. Rows with the same
    ``doc_id`` and size, including null ids, all count and are sampled together as one document.
    """
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not (values and budgets) or min(*values, *budgets, max_epochs) < 0:
        raise ValueError(
            "weights and budgets must be given, and nothing may be negative"
        )
    hashed_docs = checkpoint(
        docs.select(*_mix_columns(size)).select("source_key", "size", _hash(seed))
    )
    source_sizes = hashed_docs.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_weights(source_sizes, weights)
    budgets = tuple(sorted(set(map(float, budgets))))
    targets = reduce(
        DataFrame.union,
        (_compute_targets(sources, budget, max_epochs) for budget in budgets),
    )
    return MixPlan(_with_thresholds(targets, hashed_docs), budgets, seed)


def with_copies(
    docs: DataFrame, size: Column, plan: MixPlan, budget: float = 1.0
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the ``copies`` in the mix.

    ``docs`` and ``size`` must match those used to build the plan. Empty input gives empty output.
    """
    added_cols = ("size", "source_size", "target", "copies")
    passthrough_cols = (name for name in docs.columns if name.lower() not in added_cols)
    return _allocate_copies(docs, size, plan, budget).select(
        *(col("document")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def take_mix(
    docs: DataFrame, size: Column, plan: MixPlan, budget: float = 1.0
) -> DataFrame:
    """Return one row per copy of each document in the mix, with a 1-based ``epoch``."""
    passthrough_cols = (name for name in docs.columns if name.lower() != "epoch")
    epochs = when(col("copies") > 0, sequence(lit(1), col("copies").cast("int")))
    return _allocate_copies(docs, size, plan, budget).select(
        *(col("document")[name].alias(name) for name in passthrough_cols),
        explode(epochs).alias("epoch"),
    )


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null join key that sorts null sources last."""
    return coalesce(concat(lit("="), source.cast("string")), lit("~"))


def _mix_columns(size: Column) -> list[Column]:
    size = coalesce(size.cast("bigint"), lit(0))
    return [
        _source_key(col("source")).alias("source_key"),
        col("doc_id"),
        size.alias("size"),
    ]


def _hash(seed: int) -> Column:
    full_hash = xxhash64(lit(seed), "doc_id", "size")
    return shiftrightunsigned(full_hash, 64 - _HASH_BITS).alias("hash")


def _allocate_copies(
    docs: DataFrame, size: Column, plan: MixPlan, budget: float
) -> DataFrame:
    if budget not in plan.budgets:
        raise ValueError(f"the plan has the budgets {plan.budgets}, not {budget}")
    keyed_docs = docs.select(*_mix_columns(size), struct("*").alias("document"))
    joined = lookup_join(
        keyed_docs, {"source_key": plan.quotas.where(col("budget") == budget)}
    )
    extra_copy = (_hash(plan.seed) < col("threshold")).cast("bigint")
    return joined.withColumn("copies", col("epochs") + extra_copy)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = array(*(_source_key(lit(source)) for source in weights))
        weight_by_key = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        weight = coalesce(weight_by_key[col("source_key")], lit(0.0))
        return checkpoint(sources.withColumn("weight", weight))
    numbered = number_rows(sources, ["source_key"], "number").frame
    weight_cycle = lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_cycle[col("number") % len(weights)]
    ).drop("number")


def _compute_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= tokens_per_weight * weight
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            sum_where(is_capped, "source_size"),
            sum_where(~is_capped, "weight"),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        prev_capped_count = capped_count
        tokens_per_weight = max(
            tokens_per_weight,
            (budget * total_size - max_epochs * capped_size) / uncapped_weight,
        )

    target = least(cap, tokens_per_weight * weight)
    return sources.select(
        "source_key",
        lit(budget).alias("budget"),
        "source_size",
        target.alias("target"),
        coalesce(floor(try_divide(target, size)), lit(0)).alias("epochs"),
    )


def _with_thresholds(targets: DataFrame, hashed_docs: DataFrame) -> Sized:
    """Compute the hash thresholds, most significant bits first.

    ``owed`` tracks the tokens still needed beyond the current threshold.
    """
    remaining = col("target") - col("epochs") * col("source_size")
    quotas = materialize(
        targets.withColumns({"threshold": lit(0).cast("bigint"), "owed": remaining})
    )
    join_keys = ["source_key", "budget"]
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        unmet_quotas = quotas.where(col("owed") > 0).select(
            *join_keys, "threshold", "owed"
        )
        if unmet_quotas.frame.isEmpty():
            break
        refined = quotas.frame.join(
            _refine_thresholds(unmet_quotas, hashed_docs, shift), join_keys, "left"
        ).withColumns(
            {
                "threshold": coalesce("finer_threshold", "threshold"),
                "owed": coalesce("still_owed", lit(0.0)),
            }
        )
        quotas = materialize(refined.select(*quotas.frame.columns))
    return quotas


def _refine_thresholds(
    unmet_quotas: Sized, hashed_docs: DataFrame, shift: int
) -> DataFrame:
    """Split each quota's boundary bucket and find the sub-bucket where its target is reached."""
    threshold = col("threshold")
    remaining = col("owed")
    tokens = col("tokens")
    bucket = shiftright(col("hash") - threshold, shift)
    histogram = (
        lookup_join(hashed_docs.where(col("size") > 0), {"source_key": unmet_quotas})
        .where(bucket.between(0, (1 << _BUCKET_BITS) - 1))
        .groupBy("source_key", "budget", "threshold", "owed", bucket.alias("bucket"))
        .agg(
            F.sum("size").alias("tokens"),
            when(F.min("hash") == F.max("hash"), F.min("hash")).alias("only_hash"),
        )
    )
    running_total = F.sum(tokens).over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    )
    with_remaining = histogram.withColumn("owed", remaining - (running_total - tokens))
    # Include the boundary document if that brings the source closer to its target.
    final_threshold = col("only_hash") + (2 * remaining >= tokens).cast("bigint")
    return with_remaining.where((remaining > 0) & (remaining <= tokens)).select(
        "source_key",
        "budget",
        coalesce(final_threshold, threshold + shiftleft("bucket", shift)).alias(
            "finer_threshold"
        ),
        when(final_threshold.isNull(), remaining).alias("still_owed"),
    )
