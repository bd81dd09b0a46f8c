"""Per-item purchase funnel (click, cart, order), written in SQL so analysts can adapt it.

A user completes the funnel if their first cart add at or after their first click is no later than
their last order. This needs only a few timestamps per user and item, avoiding a pairwise event join.
"""

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.adhoc import run_sql
from clickmill.sources.tables import SCHEMAS

FUNNEL_VIEWS = {
    "funnel_steps": """
        SELECT login_user_id AS user_code, event_variable.commodity_no AS item_code,
               event_name, event_time
        FROM event_docs
        WHERE login_user_id IS NOT NULL AND event_time IS NOT NULL
          AND event_variable.commodity_no IS NOT NULL
    """,
    "funnel_clickers": """
        SELECT user_code, item_code,
               min(event_time) FILTER (WHERE event_name = 'click_goodsDetails') AS first_click,
               max(event_time) FILTER (WHERE event_name = 'order_submit') AS last_order
        FROM funnel_steps
        WHERE event_name IN ('click_goodsDetails', 'order_submit')
        GROUP BY user_code, item_code
        HAVING first_click IS NOT NULL
    """,
    "funnel_journeys": """
        SELECT clicker.user_code, clicker.item_code, last_order, min(cart.event_time) AS first_cart
        FROM funnel_clickers AS clicker
        LEFT JOIN funnel_steps AS cart
          ON cart.user_code = clicker.user_code AND cart.item_code = clicker.item_code
         AND cart.event_name = 'cart_add' AND cart.event_time >= first_click
        GROUP BY clicker.user_code, clicker.item_code, last_order
    """,
    "funnel_totals": """
        SELECT item_code, count(*) AS click_users, count(first_cart) AS cart_users,
               count_if(last_order >= first_cart) AS order_users
        FROM funnel_journeys
        GROUP BY item_code
    """,
}

FUNNEL_BY_ITEM = """
    SELECT item_code, item_id, click_users, cart_users, order_users
    FROM funnel_totals LEFT JOIN saved_goods USING (item_code)
"""


def follow_purchases(spark: SparkSession, events: str, goods: str) -> DataFrame:
    """Count the users who clicked each item, then added it to the cart, then ordered it.

    ``events`` and ``goods`` are the paths to the ``event_docs`` and ``saved_goods`` tables.
    """
    paths = {"event_docs": events, "saved_goods": goods}
    tables = {
        name: {"path": path, "schema": SCHEMAS[name]} for name, path in paths.items()
    }
    return run_sql(spark, FUNNEL_BY_ITEM, tables, views=FUNNEL_VIEWS)
