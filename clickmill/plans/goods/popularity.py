"""Popularity-based recommendations, which need no trained model or user history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
)

from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordering import number_rows
from clickmill.operators.ranking import top_n_per_group
from clickmill.operators.sizing import Sized

# Number of popularity ranks checked against a user's clicks at a time.
_PAGE_SIZE = 1024


def rank_by_popularity(pairs: DataFrame) -> Sized:
    """Rank the items in distinct pairs by user count (``popularity``); ``place`` is zero-based."""
    clicked = pairs.where(isnotnull("item_code"))
    items = clicked.groupBy("item_code").agg(count("*").alias("popularity"))
    return number_rows(items, [desc("popularity"), "item_code"], "place")


def recommend_popular(ranking: Sized, pairs: DataFrame, limit: int) -> DataFrame:
    """Recommend the most popular items that each user has not clicked.

    ``pairs`` must be distinct. Represent a user with no clicks as a pair with a null item.
    """
    clicked = lookup_join(
        pairs, {"item_code": ranking.select("item_code", "place")}, "left"
    )
    recs = lookup_join(
        _first_unclicked_ranks(clicked, limit), {"place": ranking}, costly=True
    )
    return recs.select("user_code", "rank", "item_code", "popularity")


def _first_unclicked_ranks(clicked: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` popularity ranks whose items each user has not clicked.

    For a user with n clicked items, only the first n + limit ranks need checking, so the cost
    scales with the number of clicks rather than with users times items.
    """
    bounds = clicked.groupBy("user_code").agg(
        (count("place") + limit - 1).alias("last")
    )
    last_page = floor(col("last") / _PAGE_SIZE)
    pages = bounds.withColumn("page", explode(sequence(lit(0), last_page)))
    page = floor(col("place") / _PAGE_SIZE).alias("page")
    clicked_by_page = clicked.groupBy("user_code", page).agg(
        collect_list("place").alias("taken")
    )

    page_start = col("page") * _PAGE_SIZE
    ranks = sequence(page_start, least(page_start + _PAGE_SIZE - 1, "last"))
    unclicked_ranks = F.slice(coalesce(array_except(ranks, "taken"), ranks), 1, limit)
    candidates = pages.join(clicked_by_page, ["user_code", "page"], "left")
    candidates = candidates.select("user_code", explode(unclicked_ranks).alias("place"))
    return top_n_per_group(candidates, ["user_code"], ["place"], limit)
