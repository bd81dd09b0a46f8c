"""DuckDB SQL equivalents of the goods queries with exact results; views match the table names."""

from clickmill.plans.exports.sql import EXPORT_RECORDS_CTE

CLICKS_CTE = """all_clicks AS (
    SELECT doc_id, login_user_id AS user_code, event_variable.commodity_no AS item_code,
           event_time, received_at
    FROM event_docs WHERE event_name = 'click_goodsDetails'
), clicks AS (
    SELECT * FROM all_clicks WHERE user_code IS NOT NULL AND item_code IS NOT NULL
), pairs AS (
    SELECT user_code, item_code, count(*) AS rating FROM clicks GROUP BY user_code, item_code
)"""

_IDS_CTE = f"""{CLICKS_CTE}, codes AS (
    SELECT 'user' AS kind, user_code AS code FROM all_clicks WHERE user_code IS NOT NULL
    UNION
    SELECT 'item', item_code FROM all_clicks WHERE item_code IS NOT NULL
), ids AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY code) - 1 AS code_id FROM codes
)"""

CLICK_LOG = (
    f"WITH {CLICKS_CTE} SELECT doc_id, user_code, item_code, event_time FROM all_clicks"
)

CLICK_AUDIT = f"""
WITH {CLICKS_CTE}
SELECT count(*) AS click_count,
       count(*) - count(user_code) AS no_user, count(*) - count(item_code) AS no_item,
       (SELECT count(*) FROM clicks) AS usable_clicks,
       count(DISTINCT user_code) AS user_count, count(DISTINCT item_code) AS item_count,
       (SELECT count(*) FROM pairs) AS rating_count
FROM all_clicks
"""

DAILY_TOP_CLICKED = f"""
WITH {CLICKS_CTE}, days AS (
    SELECT event_time::DATE AS event_day, item_code, count(*) AS click_count,
           count(DISTINCT user_code) AS user_count
    FROM all_clicks WHERE event_time IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY click_count DESC, item_code)::INT AS rank,
       item_code, click_count, user_count
FROM days QUALIFY rank <= 100
"""

CODE_IDS = f"WITH {_IDS_CTE} SELECT * FROM ids"

MERGED_CODE_IDS = f"""
WITH {_IDS_CTE}, saved AS (
    SELECT 'user' AS kind, user_code AS code, user_id AS code_id FROM saved_users
    UNION ALL SELECT 'item', item_code, item_id FROM saved_goods
), largest AS (
    SELECT kind, max(code_id) AS largest_id
    FROM (SELECT kind, code_id FROM saved
          UNION ALL SELECT 'user', user_id FROM user_factors
          UNION ALL SELECT 'item', item_id FROM goods_factors)
    GROUP BY kind
)
SELECT *, false AS is_new FROM saved
UNION ALL
SELECT kind, code, coalesce(largest_id, -1) + row_number() OVER (PARTITION BY kind ORDER BY code),
       true
FROM codes ANTI JOIN saved USING (kind, code) LEFT JOIN largest USING (kind)
"""

CLICK_RATINGS = f"""
WITH {_IDS_CTE}
SELECT u.code_id AS user_id, i.code_id AS item_id, rating
FROM pairs
JOIN ids u ON u.kind = 'user' AND u.code = user_code
JOIN ids i ON i.kind = 'item' AND i.code = item_code
"""

STABLE_SPLIT = f"""
WITH {CLICKS_CTE}
SELECT *, if(('0x' || md5(user_code || '::' || item_code)[:8])::BIGINT % 10 < 8, 'train', 'test')
              AS side
FROM pairs
"""

RATINGS_FROM_BOTH_SOURCES = f"""
WITH {CLICKS_CTE}, {EXPORT_RECORDS_CTE}, exported AS (
    SELECT login_user_id AS user_code, commodity_no AS item_code, count(*) AS clicks
    FROM records
    WHERE event_name = 'click_goodsDetails' AND login_user_id IS NOT NULL
      AND commodity_no IS NOT NULL
    GROUP BY ALL
)
SELECT user_code, item_code, coalesce(exported.clicks, 0) AS export_clicks,
       coalesce(pairs.rating, 0) AS doc_clicks, export_clicks + doc_clicks AS rating
FROM exported FULL JOIN pairs USING (user_code, item_code)
"""

RATINGS_OVER_ALL_DELIVERIES = f"""
WITH {CLICKS_CTE}
SELECT user_code, item_code, count(*) AS rating, count(DISTINCT received_at::DATE) AS deliveries,
       max(event_time) AS last_event_time
FROM clicks GROUP BY user_code, item_code
"""

COCLICK_NEIGHBORS = f"""
WITH {CLICKS_CTE}, links AS (
    SELECT user_code, item_code, count(*) OVER (PARTITION BY item_code) AS users FROM pairs
), shared AS (
    SELECT a.item_code, b.item_code AS neighbor_code, count(*) AS shared_users,
           count(*) / sqrt(min(a.users) * min(b.users)) AS cosine
    FROM links a JOIN links b ON a.user_code = b.user_code AND a.item_code <> b.item_code
    GROUP BY a.item_code, b.item_code
)
SELECT item_code,
       row_number() OVER (PARTITION BY item_code ORDER BY shared_users DESC, neighbor_code)::INT
           AS rank,
       neighbor_code, shared_users, cosine
FROM shared QUALIFY rank <= 10
"""

COCLICK_RECOMMENDATIONS = f"""
WITH {CLICKS_CTE}, neighbors AS ({COCLICK_NEIGHBORS}), votes AS (
    SELECT user_code, neighbor_code, sum(floor(cosine * 1e9)::BIGINT) / 1e9 AS score
    FROM pairs JOIN neighbors USING (item_code) GROUP BY user_code, neighbor_code
)
SELECT user_code,
       row_number() OVER (PARTITION BY user_code ORDER BY score DESC, item_code)::INT AS rank,
       item_code, score
FROM (SELECT user_code, neighbor_code AS item_code, score FROM votes)
ANTI JOIN pairs USING (user_code, item_code) QUALIFY rank <= 10
"""
