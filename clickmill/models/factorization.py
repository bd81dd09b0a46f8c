"""Matrix factorisation by alternating least squares (ALS).

Ratings have ``user_id``, ``item_id`` and ``rating`` columns. Item factors are initialised from a
hash of the seed and item ID, and every later step is exact, so a given seed reproduces the model up
to rounding at any data size and on any cluster. MLlib's ALS cannot guarantee this: initialisation
depends on its block layout, IDs must be 32-bit, and one task holds all ratings of a user or item.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, pmod, xxhash64

from clickmill.functions import metrics
from clickmill.functions.splits import DEFAULT_SEED
from clickmill.functions.vectors import dot
from clickmill.operators.block_regression import PartitionedObservations, Ridge, Vectors
from clickmill.operators.lookup import lookup_join
from clickmill.operators.paired_regression import GroupedObservations
from clickmill.operators.search import top_scores
from clickmill.operators.sizing import Sized, materialize
from clickmill.session import get_broadcast_threshold, run_concurrently
from clickmill.sources.tables import empty_table

RANK = 10
LIST_LENGTH = 10

# Each half-step uses at most 1 / _MIN_SHARES of the broadcast threshold, even with few iterations.
_MIN_SHARES = 32

# Ratings keyed by ``key`` and ``other``, plus optional warm-start rows for those keys.
_Side = tuple[Sized, DataFrame | None]


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``implicit`` treats a rating r as preference 1 with confidence 1 + r."""

    iterations: int
    rank: int = RANK
    regularisation: float = 0.01
    implicit: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.iterations, self.rank, self.regularisation) <= 0:
            raise ValueError("iterations, rank and regularisation must be positive")


@dataclass(frozen=True)
class FactorModel:
    """Latent factors (``features``) per ``user_id`` and ``item_id``, scored by dot product."""

    users: Sized
    items: Sized
    rank: int

    def predict(self, pairs: DataFrame, drop_unknown: bool = False) -> DataFrame:
        """Add ``prediction``; a pair with an unknown user or item gets null or is dropped."""
        vectors = {
            "user_id": self.users.select("user_id", user_features="features"),
            "item_id": self.items.select("item_id", item_features="features"),
        }
        score = dot(col("user_features"), col("item_features"), self.rank)
        joined = lookup_join(pairs, vectors, "inner" if drop_unknown else "left")
        return joined.select(*pairs.columns, score.alias("prediction"))

    def rmse(self, ratings: DataFrame) -> float | None:
        """Return the RMSE over ratings with a known user and item, or None if there are none."""
        rmse_expr = metrics.rmse(col("rating"), col("prediction"))
        return self.predict(ratings, drop_unknown=True).agg(rmse_expr).first()[0]

    def top_items(
        self, limit: int = LIST_LENGTH, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the top-scoring items for every user, or for each ``user_id`` in ``users``."""
        return top_scores(
            _filter_vectors(self.users, users, "user_id"), self.items, limit
        )

    def top_unrated_items(
        self, ratings: DataFrame, users: DataFrame, limit: int
    ) -> DataFrame:
        """Return the top-scoring items that each ``user_id`` in ``users`` has not rated."""
        return top_scores(
            _filter_vectors(self.users, users, "user_id"), self.items, limit, ratings
        )

    def top_users(
        self, limit: int = LIST_LENGTH, items: DataFrame | None = None
    ) -> DataFrame:
        """Return the top-scoring users for every item, or for each ``item_id`` in ``items``."""
        return top_scores(
            _filter_vectors(self.items, items, "item_id"), self.users, limit
        )


def _filter_vectors(vectors: Sized, keys_df: DataFrame | None, key: str) -> Sized:
    if keys_df is None:
        return vectors
    return materialize(
        vectors.frame.join(keys_df.select(key).distinct(), key, "left_semi")
    )


def mllib_factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """Convert an MLlib model's user and item factors to this library's schema."""
    id_col = col("id").cast("bigint")
    return (
        model.userFactors.select(id_col.alias("user_id"), "features"),
        model.itemFactors.select(id_col.alias("item_id"), "features"),
    )


@dataclass(frozen=True)
class WarmStartFactors:
    """Saved ``features`` per ``user_id`` and ``item_id``, used to warm-start training.

    Moving a vector by a distance d incurs a penalty of ``inertia`` * d^2 times the sum of its
    squared ratings. This bounds its drift to 1 / sqrt(inertia) for any number or size of ratings.
    """

    users: DataFrame
    items: DataFrame
    inertia: float


def fit_factors(
    ratings: DataFrame, settings: AlsSettings, anchors: WarmStartFactors | None = None
) -> FactorModel:
    """Fit an ALS model with a factor vector for every user and item that has a rating."""

    def init_factors(items: DataFrame) -> DataFrame:
        hashes = (
            pmod(xxhash64(lit(settings.seed), lit(component), "item_id"), 1024) + 1
            for component in range(1, settings.rank + 1)
        )
        features = array(*(hash_value / 1024 for hash_value in hashes))
        if anchors is not None:
            items = items.join(anchors.items.hint("merge"), "item_id", "left")
            features = coalesce("features", features)
        return items.withColumn("features", features)

    def materialize_factors(vectors: Vectors, key: str) -> Sized:
        features = col("features").cast("array<float>")
        return materialize(vectors.frame.select(col("key").alias(key), features))

    ((users, items),) = deque(
        alternate(ratings, settings, init_factors, anchors), maxlen=1
    )
    jobs = partial(materialize_factors, users, "user_id"), partial(
        materialize_factors, items, "item_id"
    )
    return FactorModel(*run_concurrently(ratings.sparkSession, *jobs), settings.rank)


def alternate(
    ratings: DataFrame,
    settings: AlsSettings,
    init_factors: Callable[[DataFrame], DataFrame],
    anchors: WarmStartFactors | None = None,
) -> Iterator[tuple[Vectors, Vectors]]:
    """Yield user and item factors (``key``, ``features``, ``explained``) after each ALS iteration.

    ``init_factors`` adds the initial ``features`` to a DataFrame of ``item_id``. The iterations use
    no randomness, and all arithmetic is in double precision.
    """
    spark = ratings.sparkSession
    rating = col("rating").cast("double")
    weight, target = (rating, 1 + rating) if settings.implicit else (lit(1.0), rating)
    id_cols = (col(key).cast("bigint").alias(key) for key in ("user_id", "item_id"))
    pairs = materialize(
        ratings.groupBy(*id_cols).agg(
            count("*").alias("observations"),
            F.sum(weight).alias("weight"),
            F.sum(target).alias("target"),
        )
    )
    if pairs.rows == 0:
        empty_df = empty_table(
            spark, "key bigint, features array<double>, explained double"
        )
        yield from [(Vectors(spark, empty_df),) * 2] * settings.iterations
        return

    def build_side(key: str, other_key: str, saved_factors: DataFrame | None) -> _Side:
        rows = pairs.select(
            "observations", "weight", "target", key=key, other=other_key
        )
        if saved_factors is None:
            return rows, None
        return rows, _warm_start_rows(
            rows.frame, saved_factors.withColumnRenamed(key, "key"), anchors.inertia
        )

    def init_items(keys: DataFrame) -> DataFrame:
        return init_factors(keys.toDF("item_id")).select(
            col("item_id").alias("key"), "features"
        )

    user_side = build_side("user_id", "item_id", anchors and anchors.users)
    item_side = build_side("item_id", "user_id", anchors and anchors.items)
    max_vectors = _max_driver_vectors(spark, settings)
    has_many_users = (
        pairs.rows > max_vectors
        and pairs.frame.select("user_id").distinct().count() > max_vectors
    )
    grouped = GroupedObservations.of(*user_side) if has_many_users else None
    if grouped is None:
        yield from _alternate_by_side(
            user_side, item_side, settings, init_items, max_vectors
        )
        return
    ridge, (_, item_anchors) = Ridge(settings.rank, settings.regularisation), item_side
    with grouped:
        initial_factors = init_items(grouped.routes.select("key"))
        iterations = grouped.alternate(
            ridge, initial_factors, settings.implicit, item_anchors
        )
        yield from islice(iterations, settings.iterations)


def _max_driver_vectors(spark: SparkSession, settings: AlsSettings) -> int:
    """Return the driver's vector limit, so all half-steps together fit the broadcast threshold."""
    half_steps = max(_MIN_SHARES, 2 * settings.iterations)
    return get_broadcast_threshold(spark) // (half_steps * 8 * (settings.rank + 3))


def _alternate_by_side(
    user_side: _Side,
    item_side: _Side,
    settings: AlsSettings,
    init_items: Callable[[DataFrame], DataFrame],
    max_vectors: int,
) -> Iterator[tuple[Vectors, Vectors]]:
    """Solve user and item factors from separate copies of the ratings; suits any matrix shape."""

    def partition_side(
        pairs: Sized, anchors: DataFrame | None
    ) -> PartitionedObservations:
        df = pairs.frame
        if anchors is not None:
            df = df.unionByName(anchors, allowMissingColumns=True).fillna(0)
        return PartitionedObservations(df, max_vectors)

    def solve(side: PartitionedObservations, fixed_factors: Vectors) -> Vectors:
        gram_matrix = (
            fixed_factors.gram_matrix(settings.rank) if settings.implicit else 0.0
        )
        return side.solve(
            Ridge(settings.rank, settings.regularisation, gram_matrix), fixed_factors
        )

    spark = user_side[0].frame.sparkSession
    by_user, by_item = run_concurrently(
        spark, partial(partition_side, *user_side), partial(partition_side, *item_side)
    )
    items = by_item.keep(init_items(by_item.keys), settings.rank)
    with by_user, by_item:
        for _ in range(settings.iterations):
            users = solve(by_user, items)
            items = solve(by_item, users)
            yield users, items


def _warm_start_rows(
    df: DataFrame, saved_factors: DataFrame, inertia: float
) -> DataFrame:
    """Build one extra zero-weight row per key with saved factors, holding its warm-start vector."""
    penalties = df.groupBy("key").agg(
        F.min("other").alias("other"),
        F.sum(float(inertia) * F.pow("target", 2) / col("observations")).alias("pull"),
    )
    # Force a sort-merge join: Spark would broadcast all saved factors based on compressed file size.
    return penalties.join(
        saved_factors.select("key", col("features").alias("anchor")).hint("merge"),
        "key",
    )
