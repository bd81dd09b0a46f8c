"""DuckDB SQL for the exact serving queries. They score every pair, so use only on test data."""

from clickmill.plans.goods.sql import CLICKS_CTE

_HAS_VALID_FEATURES = (
    "len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10"
)

SCORES_CTE = f"""users AS (
    SELECT user_id, user_code, features::DOUBLE[] AS u
    FROM user_factors LEFT JOIN saved_users USING (user_id) WHERE {_HAS_VALID_FEATURES}
), items AS (
    SELECT item_id, item_code, features::DOUBLE[] AS v
    FROM goods_factors LEFT JOIN saved_goods USING (item_id) WHERE {_HAS_VALID_FEATURES}
), scores AS (
    SELECT user_id, user_code, item_id, item_code, list_dot_product(u, v) AS score
    FROM users, items
), goods_lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
    FROM scores QUALIFY rank <= 10
), user_lists AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank
    FROM scores QUALIFY rank <= 10
)"""

GOODS_FOR_USERS = f"""
WITH {SCORES_CTE}
SELECT user_id, user_code, rank, item_id, item_code, score
FROM goods_lists WHERE user_code IS NOT NULL
"""

LISTS_BY_USER = f"""
SELECT user_id, user_code, list(item_id ORDER BY rank) AS item_ids,
       list(item_code ORDER BY rank) AS item_codes, list(score ORDER BY rank) AS scores
FROM ({GOODS_FOR_USERS}) GROUP BY user_id, user_code
"""

USERS_FOR_GOODS = (
    f"WITH {SCORES_CTE} SELECT item_id, rank, user_id, user_code, score FROM user_lists"
)

GOODS_FOR_VIDEO_MAKERS = f"""
WITH {SCORES_CTE}
SELECT user_id, user_code, rank, item_id, score FROM goods_lists
WHERE user_code IN (SELECT login_user_id FROM event_docs WHERE event_name = 'ugc_video')
"""

USERS_FOR_VIDEO_GOODS = f"""
WITH {SCORES_CTE}
SELECT item_id, item_code, rank, user_id, score FROM user_lists
WHERE item_code IN (
    SELECT event_variable.commodity_no FROM event_docs WHERE event_name = 'ugc_video'
)
"""

UNSEEN_GOODS = f"""
WITH {SCORES_CTE}, {CLICKS_CTE}
SELECT user_code,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
       item_code, score
FROM scores ANTI JOIN pairs USING (user_code, item_code)
WHERE user_code IS NOT NULL AND item_code IS NOT NULL
QUALIFY rank <= 10
"""

SIMILAR_GOODS = f"""
WITH {SCORES_CTE}, lengths AS (
    SELECT item_id, v, sqrt(list_dot_product(v, v)) AS length FROM items WHERE length > 0
), cosines AS (
    SELECT a.item_id, b.item_id AS similar_id,
           list_dot_product(a.v, b.v) / (a.length * b.length) AS cosine
    FROM lengths a JOIN lengths b ON a.item_id <> b.item_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, similar_id)::INT AS rank,
       similar_id, cosine
FROM cosines QUALIFY rank <= 10
"""

POPULAR_UNSEEN_GOODS = f"""
WITH {SCORES_CTE}, {CLICKS_CTE}, cold AS (
    SELECT login_user_id AS user_code FROM event_docs WHERE login_user_id IS NOT NULL
    EXCEPT SELECT user_code FROM users
), offers AS (
    SELECT * FROM cold, (SELECT item_code, count(*) AS popularity FROM pairs GROUP BY item_code)
)
SELECT user_code,
       row_number() OVER (PARTITION BY user_code ORDER BY popularity DESC, item_code)::INT AS rank,
       item_code, popularity
FROM offers ANTI JOIN pairs USING (user_code, item_code) QUALIFY rank <= 10
"""

RENUMBERED_FACTORS = f"""
WITH {SCORES_CTE}
SELECT 'user' AS kind, user_code AS code, row_number() OVER (ORDER BY user_id) - 1 AS code_id,
       u::FLOAT[] AS features
FROM users WHERE user_code IS NOT NULL
UNION ALL
SELECT 'item', item_code, row_number() OVER (ORDER BY item_id) - 1, v::FLOAT[]
FROM items WHERE item_code IS NOT NULL
"""

ID_STATUSES = f"""
WITH ids AS (
    SELECT 'user' AS kind, user_id AS code_id, user_code AS code, features
    FROM saved_users FULL JOIN user_factors USING (user_id)
    UNION ALL
    SELECT 'item', item_id, item_code, features
    FROM saved_goods FULL JOIN goods_factors USING (item_id)
)
SELECT kind, code_id, code,
       CASE WHEN features IS NULL THEN 'no_factors' WHEN NOT ({_HAS_VALID_FEATURES}) THEN 'bad_factors'
            WHEN code IS NULL THEN 'no_code' ELSE 'ok' END AS status
FROM ids
"""

PAIR_SCORES = f"""
WITH {SCORES_CTE}, {CLICKS_CTE}
SELECT user_code, item_code, user_id, item_id, rating, list_dot_product(u, v) AS score
FROM pairs JOIN users USING (user_code) JOIN items USING (item_code)
"""

DAILY_RMSE = f"""
WITH {SCORES_CTE}, {CLICKS_CTE}, days AS (
    SELECT received_at::DATE AS received_day, user_code, item_code, count(*) AS rating
    FROM clicks GROUP BY ALL
), errors AS (
    SELECT received_day, rating - list_dot_product(u, v) AS error
    FROM days LEFT JOIN users USING (user_code) LEFT JOIN items USING (item_code)
)
SELECT received_day, count(*) AS pairs, count(error) AS scored_pairs,
       sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY received_day
"""

RANKING_QUALITY = f"""
WITH {SCORES_CTE}, {CLICKS_CTE}
SELECT user_code, count(*) AS clicked_items, count(rank) AS hits,
       count(rank) / 10 AS precision_at_10, count(rank) / count(*) AS recall_at_10,
       min(rank) AS first_hit_rank
FROM pairs SEMI JOIN users USING (user_code) LEFT JOIN goods_lists USING (user_code, item_code)
GROUP BY user_code
"""

GOODS_EXPOSURE = f"""
WITH {SCORES_CTE}
SELECT item_id, count(rank) AS list_count, count(*) FILTER (rank = 1) AS first_count,
       count(rank) / nullif((SELECT count(*) FROM users), 0) AS user_share
FROM items LEFT JOIN goods_lists USING (item_id) GROUP BY item_id
"""

CANDIDATE_FEATURES = f"""
WITH {SCORES_CTE}, {CLICKS_CTE}, candidates AS (
    SELECT * FROM scores WHERE user_code IS NOT NULL AND item_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) <= 50
), earlier AS (
    SELECT user_code AS u, item_code AS i FROM clicks WHERE received_at < '2024-03-25'
), later AS (
    SELECT user_code AS u, item_code AS i FROM clicks WHERE received_at >= '2024-03-25'
)
SELECT user_code, item_id, item_code, score,
       (SELECT count(*) FROM earlier WHERE u = user_code AND i = item_code) AS pair_clicks,
       (SELECT count(*) FROM earlier WHERE u = user_code) AS user_clicks,
       (SELECT count(*) FROM earlier WHERE i = item_code) AS item_clicks,
       (EXISTS (FROM later WHERE u = user_code AND i = item_code))::DOUBLE AS label
FROM candidates
"""
