"""Map user and item codes to dense numeric ids, stored as tables to scale to any cardinality."""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit

from clickmill.functions.columns import union_with_label
from clickmill.models.recommender import Recommender
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordering import number_rows
from clickmill.operators.sizing import Sized
from clickmill.plans.goods.clicks import (
    all_clicks,
    count_clicks_per_pair,
    has_both_codes,
)
from clickmill.session import run_concurrently
from clickmill.sources.documents import read_event_documents
from clickmill.storage.folders import exists
from clickmill.storage.versions import write_tables
from clickmill.storage.workspace import checkpoint

_KINDS = ("user", "item")


class IdTables(NamedTuple):
    """Lookup tables mapping ``user_code`` to ``user_id`` and ``item_code`` to ``item_id``."""

    saved_users: DataFrame
    saved_goods: DataFrame


def union_id_tables(tables: IdTables, *extra_cols: str) -> DataFrame:
    """Union both id tables with columns ``kind``, ``code``, ``code_id`` and any ``extra_cols``."""
    tables_by_kind = {
        kind: table.select(f"{kind}_code", f"{kind}_id", *extra_cols).toDF(
            "code", "code_id", *extra_cols
        )
        for kind, table in zip(_KINDS, tables)
    }
    return union_with_label("kind", tables_by_kind)


@dataclass(frozen=True)
class IndexedClicks:
    """Click counts per user-item pair, with the id tables for their codes."""

    pairs: DataFrame
    users: Sized
    items: Sized

    def ratings(self) -> DataFrame:
        """Return the pairs that have both codes, joined to their ``user_id`` and ``item_id``."""
        id_tables = {"user_code": self.users, "item_code": self.items}
        return lookup_join(self.pairs.where(has_both_codes()), id_tables)

    def stored_ratings(self) -> DataFrame:
        """Checkpoint only the ids and ``rating`` for repeated reads during training."""
        return checkpoint(self.ratings().select("user_id", "item_id", "rating"))

    def with_codes(self, recs: DataFrame) -> DataFrame:
        """Add user and item codes to recommendations keyed by id."""
        return lookup_join(
            recs, {"user_id": self.users, "item_id": self.items}, costly=True
        )


def _distinct_codes(clicks: DataFrame, kind: str) -> DataFrame:
    code_col = f"{kind}_code"
    return clicks.select(code_col).where(isnotnull(code_col)).distinct()


def _assign_ids(codes: DataFrame, kind: str, start: int = 0) -> Sized:
    numbered = number_rows(codes, [f"{kind}_code"], f"{kind}_id", start)
    return numbered.select(f"{kind}_id", f"{kind}_code")


def index_clicks(clicks: DataFrame) -> IndexedClicks:
    """Assign zero-based user and item ids in code point order, scanning the clicks once.

    Clicks are aggregated per pair before any join, which limits skew by reducing even the most
    active user to one row per item.
    """
    return index_pairs(checkpoint(count_clicks_per_pair(clicks)))


def index_pairs(pairs: DataFrame) -> IndexedClicks:
    """Assign ids to the users and items in materialized click counts."""
    tasks = (
        partial(_assign_ids, _distinct_codes(pairs, kind), kind) for kind in _KINDS
    )
    return IndexedClicks(pairs, *run_concurrently(pairs.sparkSession, *tasks))


def write_id_tables(spark: SparkSession, source: str, target: str) -> IdTables:
    """Write an id for every user and item in the goods clicks; ``target`` must not exist yet."""
    if exists(spark, target):
        raise FileExistsError(target)
    indexed = index_clicks(all_clicks(read_event_documents(spark, source)))
    tables = IdTables(indexed.users.frame, indexed.items.frame)
    return IdTables(**write_tables(spark, target, tables._asdict()))


def _extend_id_table(
    saved: DataFrame, factors: DataFrame, clicks: DataFrame, kind: str
) -> DataFrame:
    id_col, code_col = f"{kind}_id", f"{kind}_code"
    # Also reserve ids found only in the factors, or a new code would inherit an orphaned vector.
    used_ids = saved.select(id_col).union(factors.select(id_col))
    (max_id,) = used_ids.agg(coalesce(F.max(id_col), lit(-1))).first()
    new_codes = _distinct_codes(clicks, kind).join(saved, code_col, "left_anti")
    new_ids = _assign_ids(new_codes, kind, max_id + 1).frame.withColumn(
        "is_new", lit(True)
    )
    return saved.withColumn("is_new", lit(False)).unionByName(new_ids)


def with_new_codes(saved: Recommender, pairs: DataFrame) -> Recommender:
    """Return the recommender with ids, flagged ``is_new``, for new codes in materialized pairs."""
    users, items = run_concurrently(
        pairs.sparkSession,
        partial(_extend_id_table, saved.saved_users, saved.user_factors, pairs, "user"),
        partial(
            _extend_id_table, saved.saved_goods, saved.goods_factors, pairs, "item"
        ),
    )
    return replace(saved, saved_users=users, saved_goods=items)


def merge_new_codes(
    spark: SparkSession, source: str, model_folder: str, target: str
) -> IdTables:
    """Assign ids above a saved recommender's maximum to new codes, flagging them ``is_new``.

    The extended id tables are published with the unchanged factors as a new version of ``target``,
    which may be the same as ``model_folder``.
    """
    pairs = checkpoint(
        count_clicks_per_pair(all_clicks(read_event_documents(spark, source)))
    )
    merged = with_new_codes(Recommender.load(spark, model_folder), pairs).publish(
        target
    )
    return IdTables(merged.saved_users, merged.saved_goods)
