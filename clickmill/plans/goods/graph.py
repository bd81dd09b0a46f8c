"""Item-based recommendations and connected components from the user-item click graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, sqrt, when

from clickmill.functions.columns import union_with_label
from clickmill.operators.components import connected_components
from clickmill.operators.cooccurrence import top_cooccurrences
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ordering import number_rows
from clickmill.operators.ranking import top_n_per_group
from clickmill.operators.sizing import materialize
from clickmill.plans.goods.clicks import PAIR_KEYS
from clickmill.plans.goods.ids import index_clicks

# Sum cosine similarities as fixed-point integers so that summation order cannot affect ranks.
_COSINE_SCALE = 1e9


def find_neighbors(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return each item's most co-clicked items, given materialized distinct user-item pairs."""
    user_counts = pairs.groupBy("item_code").agg(count("*").alias("users"))
    items = number_rows(user_counts, ["item_code"], "member")
    edges = lookup_join(pairs, {"item_code": items}).select(
        col("user_code").alias("group"), "member"
    )
    neighbors = items.select(
        neighbor="member", neighbor_code="item_code", neighbor_users="users"
    )
    cooccurrences = top_cooccurrences(edges, limit)
    enriched = lookup_join(
        cooccurrences, {"member": items, "neighbor": neighbors}, costly=True
    )
    cosine = col("shared") / sqrt(col("users").cast("double") * col("neighbor_users"))
    return enriched.select(
        "item_code",
        "rank",
        "neighbor_code",
        col("shared").alias("shared_users"),
        cosine.alias("cosine"),
    )


def recommend_neighbors(
    neighbors: DataFrame, pairs: DataFrame, limit: int = 10
) -> DataFrame:
    """Recommend the unclicked items most similar to each user's clicked items.

    A candidate's score is the sum of its cosine similarities to the clicked items that have it
    among their ``neighbors``. ``pairs`` must be distinct.
    """
    weight = floor(col("cosine") * _COSINE_SCALE).alias("weight")
    neighbor_weights = materialize(
        neighbors.select("item_code", "neighbor_code", weight)
    )
    scores = (
        lookup_join(pairs, {"item_code": neighbor_weights})
        .groupBy("user_code", col("neighbor_code").alias("item_code"))
        .agg((F.sum("weight") / _COSINE_SCALE).alias("score"))
    )
    unseen = scores.join(pairs, list(PAIR_KEYS), "left_anti")
    recs = top_n_per_group(unseen, ["user_code"], [desc("score"), "item_code"], limit)
    return recs.select("user_code", "rank", "item_code", "score")


def find_click_components(clicks: DataFrame) -> DataFrame:
    """Label each user and item with its connected component (``island``) in the click graph.

    Each component is identified by its smallest user code.
    """
    indexed = index_clicks(clicks)
    # Users get non-negative node ids, in code order; items get negative ones.
    user_node = col("user_id")
    item_node = -1 - col("item_id")
    edges = indexed.ratings().select(user_node.alias("a"), item_node.alias("b"))
    labels = connected_components(edges)
    is_user = col("node") >= 0
    stats = labels.frame.groupBy("component").agg(
        F.min(when(is_user, col("node"))).alias("user_id"),
        count_if(is_user).alias("island_users"),
        count_if(~is_user).alias("island_items"),
    )
    components = stats.join(
        indexed.users.select("user_id", island="user_code").hinted, "user_id"
    )
    nodes = {
        "user": indexed.users.frame.select("user_code", user_node).toDF("code", "node"),
        "item": indexed.items.frame.select("item_code", item_node).toDF("code", "node"),
    }
    labeled_nodes = union_with_label("kind", nodes).join(labels.hinted, "node")
    enriched = lookup_join(
        labeled_nodes, {"component": materialize(components)}, costly=True
    )
    return enriched.select("kind", "code", "island", "island_users", "island_items")
