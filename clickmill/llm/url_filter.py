"""Allow or block URLs by rule, falling back to gradient-boosted trees on URL features.

Features and short rule lists are column expressions, suffix statistics are broadcast and the trees
run in MLlib, so classification takes a single scan with no shuffle. A blocklist of any size can be
passed as a DataFrame and is applied with joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from clickmill.functions.columns import with_columns_once
from clickmill.models.boosting import TreeSettings, fit_trees
from clickmill.models.classification import with_probability
from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import Sized, materialize
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage.workspace import checkpoint_with_aggregates

ALLOW, BLOCK = "allow", "block"
URL_TREES = TreeSettings(trees=12, depth=4)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TRAINING_PARTITIONS = 8

# Prior weight, in URLs, for smoothing each suffix's block rate towards the global rate.
# Suffixes with fewer URLs get no statistics, to avoid target leakage.
_PRIOR_URLS = 10


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path


# Up to a few hundred rules, or a DataFrame of any size with the same three fields.
Rules = Sequence[Rule] | DataFrame


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier: trees, the global block rate, and per-suffix block rates and URL counts."""

    trees: GBTClassificationModel | None
    blocked_share: float
    suffixes: dict[str, tuple[float, int]]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or ``""``."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, _CAPITALS, _CAPITALS.lower())


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or ``""`` if there is no host."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def label_by_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Build training examples (``url``, ``blocked``) from the pages that match a rule."""
    matched = _with_matching_rule(pages.select("url"), rules).where(
        col("ruling").isNotNull()
    )
    return matched.select("url", (col("ruling.verdict") == BLOCK).alias("blocked"))


def fit_url_model(
    labelled: DataFrame, max_urls: int = 200_000, settings: TreeSettings = URL_TREES
) -> UrlModel:
    """Train a model to predict ``blocked`` from ``url``.

    Uses the ``max_urls`` distinct examples with the lowest hashes, dropping rows with a null in
    either column. With one class the model always predicts it; with no examples it allows all URLs.
    """
    examples = labelled.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    sampled = (
        examples.distinct().orderBy(xxhash64("url"), "url", "label").limit(max_urls)
    )
    # MLlib samples split points per partition, so make the partitioning and order deterministic.
    repartitioned = sampled.repartition(_TRAINING_PARTITIONS).sortWithinPartitions(
        "url", "label"
    )
    train_df, (n_urls, n_blocked) = checkpoint_with_aggregates(
        _with_host_and_path(repartitioned), F.count("*"), F.sum("label")
    )
    block_rate = n_blocked / max(1, n_urls)
    if n_blocked in (0, n_urls):
        return UrlModel(None, block_rate, {})

    url_count = F.count("*").alias("seen")
    suffix_stats = (
        train_df.select(explode(array(*_suffixes())).alias("suffix"), "label")
        .groupBy("suffix")
        .agg(
            (F.sum("label") + _PRIOR_URLS * block_rate) / (url_count + _PRIOR_URLS),
            url_count,
        )
        .where(col("seen") >= _PRIOR_URLS)
    )
    suffixes = {
        suffix: (rate, count) for suffix, rate, count in sorted(suffix_stats.collect())
    }
    features_df = _with_features(train_df, UrlModel(None, block_rate, suffixes))
    trees = fit_trees(features_df.select("label", "features"), settings)
    return UrlModel(trees, block_rate, suffixes)


def judge_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and ``block_score`` columns.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a URL is blocked when its score is at least the threshold. A ``url`` that is null,
    empty or missing ``://`` has an empty host and path and falls back to the model. URLs are never
    truncated, identical rows get the same verdict, and empty input stays empty.

    A rules DataFrame is unordered, so ties go to ``block`` and then to the name that sorts last.
    A null path defaults to ``/``, and rows without a host or a valid verdict are ignored.
    """
    df = _with_matching_rule(pages.select("url", struct("*").alias("page")), rules)
    if model.trees is None:
        scored = df.withColumn("probability", lit(model.blocked_share))
    else:
        scored = with_probability(model.trees, _with_features(df, model))
    model_verdict = when(col("probability") >= threshold, BLOCK).otherwise(ALLOW)
    new_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("ruling.rule"),
        "verdict": coalesce("ruling.verdict", model_verdict),
        "block_score": col("probability"),
    }
    return scored.select(
        *(
            col("page")[name].alias(name)
            for name in pages.columns
            if name.lower() not in new_cols
        ),
        *(column.alias(name) for name, column in new_cols.items()),
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the URL's numeric lexical features, keyed by feature name."""
    url = coalesce(url, lit(""))
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&;]+"),
        "empty_parameters": count_matches(query, r"=(?=[&;]|\z)"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, or 0 for empty text."""
    counts = transform(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lambda character: length(text) - length(replace(text, character)),
    )
    size = length(text)
    return aggregate(counts, lit(0.0), lambda acc, n: acc - n / size * log2(n / size))


def _suffixes() -> list[Column]:
    """Return the last host label, last two host labels and path extension, prefixed by type."""
    host, path = col("host"), col("path")
    return [
        concat(lit("1:"), substring_index(host, ".", -1)),
        concat(lit("2:"), substring_index(host, ".", -2)),
        concat(lit("/:"), regexp_extract(path, r"\.(\w{1,8})\z", 1)),
    ]


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add a ``features`` vector derived from ``url``, ``host`` and ``path``."""
    suffix_stats = [(suffix, *values) for suffix, values in model.suffixes.items()]
    # The training sample bounds this table's size, and broadcasting keeps the sample's partitioning.
    stats_df = create_local_dataframe(
        df.sparkSession, suffix_stats, "suffix string, share double, seen bigint"
    )
    features = list(lexical_features(col("url"), col("host"), col("path")).values())
    joined = df
    for index, suffix in enumerate(_suffixes()):
        key_col, rate_col, count_col = (f"{name}_{index}" for name in stats_df.columns)
        lookup_df = broadcast(stats_df.toDF(key_col, rate_col, count_col))
        joined = joined.join(lookup_df, suffix == col(key_col), "left")
        features.append(coalesce(rate_col, lit(model.blocked_share)))
        features.append(log1p(coalesce(count_col, lit(0))))
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return joined.select(*df.columns, vector.alias("features"))


def _with_host_and_path(df: DataFrame) -> DataFrame:
    return with_columns_once(
        df, {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )


def _with_matching_rule(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``host``, ``path`` and ``ruling``: the longest matching rule and its verdict, or null."""
    if isinstance(rules, DataFrame):
        parsed = _with_host_and_path(df).withColumn("address", concat("host", "path"))
        return lookup_join(
            parsed, {"address": _match_rules(parsed, _deduplicate_rules(rules))}, "left"
        )
    dotted_host = concat(lit("."), "host")
    rule_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return _with_host_and_path(df).withColumn("ruling", coalesce(*rule_exprs, no_match))


def _deduplicate_rules(rules: DataFrame) -> Sized:
    """Return one row of ``domain``, ``rule`` and ``verdict`` per valid rule name."""
    host = col("host")
    path = coalesce("path", lit("/"))
    can_match = ~host.contains("/") & ((path == "") | path.startswith("/"))
    valid_df = rules.where(can_match & col("verdict").isin(ALLOW, BLOCK)).select(
        host.alias("domain"), concat(host, path).alias("rule"), "verdict"
    )
    return materialize(
        valid_df.groupBy("domain", "rule").agg(F.max("verdict").alias("verdict"))
    )


def _match_rules(parsed: DataFrame, rules: Sized) -> Sized:
    """Return the ``ruling`` for each ``address`` that matches a rule.

    Each URL is truncated to every distinct rule length for its domains, then joined on that prefix.
    This avoids a Cartesian product of URLs and rules for hosts that have many of both.
    """
    lengths = rules.frame.select("domain", length("rule").alias("length")).distinct()
    max_labels = rules.frame.agg(F.max(_label_count("domain"))).first()[0] or 1
    n_labels = explode(sequence(lit(1), least(_label_count("host"), lit(max_labels))))
    domains = parsed.withColumn("labels", n_labels).select(
        "address", "path", expr("substring_index(host, '.', -labels)").alias("domain")
    )
    prefix = left(concat("domain", "path"), col("length")).alias("rule")
    candidates = lookup_join(domains, {"domain": materialize(lengths)}).select(
        "address", prefix
    )
    best_match = F.max(struct(length("rule"), "verdict", "rule"))
    ruling = struct(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
    matched = lookup_join(
        candidates, {"rule": rules.select("rule", "verdict")}, costly=True
    )
    return materialize(matched.groupBy("address").agg(ruling.alias("ruling")))


def _label_count(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1
