"""A persisted goods recommender: latent factors by id, plus code-to-id lookup tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.vectors import is_finite_vector
from clickmill.models.factorization import RANK, FactorModel, mllib_factors
from clickmill.operators.sizing import measure
from clickmill.session import run_concurrently
from clickmill.sources.tables import read_table, create_local_dataframe, table_path
from clickmill.storage.folders import exists
from clickmill.storage.versions import get_current_version_path, publish_tables

_TABLES = ("saved_users", "saved_goods", "user_factors", "goods_factors")


@dataclass(frozen=True)
class Recommender:
    """The four stored tables. An id may be missing from its lookup table or its factor table."""

    saved_users: DataFrame
    saved_goods: DataFrame
    user_factors: DataFrame
    goods_factors: DataFrame
    rank: int = RANK

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        """Load a recommender from a folder, using the current version if it is versioned.

        Besides the four tables, the folder may contain an MLlib ``ALSModel`` in ``model`` with
        ``users.parquet`` (userCode, userId) and ``items.parquet`` (itemCode, itemId).
        """
        folder = get_current_version_path(spark, folder)
        if not exists(spark, f"{folder}/model/metadata"):
            tables = (read_table(spark, folder, name) for name in _TABLES)
            return cls(*tables, _saved_rank(spark, folder))

        def read_id_lookup(entity: str) -> DataFrame:
            return spark.read.parquet(table_path(folder, f"{entity}s")).select(
                col(f"{entity}Id").cast("bigint").alias(f"{entity}_id"),
                col(f"{entity}Code").alias(f"{entity}_code"),
            )

        model = ALSModel.load(f"{folder}/model")
        return cls(
            read_id_lookup("user"),
            read_id_lookup("item"),
            *mllib_factors(model),
            model.rank,
        )

    def publish(
        self, folder: str, reports: Mapping[str, DataFrame] | None = None
    ) -> "Recommender":
        """Publish all tables as one new version of ``folder`` and return the reloaded model."""
        spark = self.saved_users.sparkSession
        tables = {name: getattr(self, name) for name in _TABLES}
        if self.rank != RANK:
            tables["rank"] = create_local_dataframe(spark, [(self.rank,)], "rank int")
        published = publish_tables(spark, folder, {**tables, **(reports or {})})
        return Recommender(*(published[name] for name in _TABLES), self.rank)

    def updated(self, model: FactorModel) -> "Recommender":
        """Return a copy with the model's factors upserted by id."""

        def upsert(
            existing_df: DataFrame, updates_df: DataFrame, key: str
        ) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df, key, "left_anti")
            )

        return replace(
            self,
            user_factors=upsert(self.user_factors, model.users.frame, "user_id"),
            goods_factors=upsert(self.goods_factors, model.items.frame, "item_id"),
        )

    def user_vectors(self) -> DataFrame:
        """Return ``user_id`` and ``features`` for users with a valid factor vector."""
        return self.user_factors.where(is_finite_vector(col("features"), self.rank))

    def item_vectors(self) -> DataFrame:
        """Return ``item_id`` and ``features`` for items with a valid factor vector."""
        return self.goods_factors.where(is_finite_vector(col("features"), self.rank))

    def known_users(self) -> DataFrame:
        """Return users with both a ``user_code`` and a valid vector."""
        return self.user_vectors().join(self.saved_users, "user_id")

    def known_items(self) -> DataFrame:
        """Return items with both an ``item_code`` and a valid vector."""
        return self.item_vectors().join(self.saved_goods, "item_id")

    def factor_model(self) -> FactorModel:
        """Build a factor model from all valid vectors, including those without a code."""
        vector_dfs = (self.user_vectors(), self.item_vectors())
        sized = run_concurrently(
            vector_dfs[0].sparkSession, *(partial(measure, df) for df in vector_dfs)
        )
        return FactorModel(*sized, self.rank)


def _saved_rank(spark: SparkSession, folder: str) -> int:
    """Return the factor rank, which is stored only when it differs from the default."""
    path = table_path(folder, "rank")
    return spark.read.parquet(path).first()["rank"] if exists(spark, path) else RANK
