"""DuckDB SQL equivalents of the exact event queries, over the ``event_docs`` view."""

from clickmill.plans.exports.sql import EXPORT_RECORDS_CTE

NAME_COUNTS = """
SELECT event_name, count(*) AS event_count,
       row_number() OVER (ORDER BY count(*), event_name NULLS FIRST) AS rank
FROM event_docs GROUP BY event_name
"""

VARIABLE_COVERAGE = """
SELECT event_name, count(*) AS docs,
       count(*) FILTER (v IS NULL) AS no_variable,
       count(*) FILTER (v IS NOT NULL AND coalesce(v.commodity_no, v.video_no, v.keyword) IS NULL)
           AS empty_variable,
       count(v.commodity_no) AS with_commodity,
       count(v.video_no) AS with_video,
       count(v.keyword) AS with_keyword
FROM (SELECT event_name, event_variable AS v FROM event_docs) GROUP BY event_name
"""

HEAVY_USERS = """
SELECT login_user_id, count(*) AS event_count,
       count(*) FILTER (event_name = 'click_goodsDetails') AS goods_clicks,
       count(*) FILTER (event_name = 'ugc_video') AS video_events,
       count(DISTINCT event_variable.commodity_no) FILTER (event_name = 'click_goodsDetails')
           AS distinct_goods
FROM event_docs GROUP BY login_user_id HAVING count(*) >= 10
"""

DAILY_ACTIVITY = """
WITH numbered AS (
    SELECT event_time::DATE AS event_day, event_name, login_user_id,
           row_number() OVER (PARTITION BY event_time::DATE, event_name, login_user_id) AS nth
    FROM event_docs
)
SELECT event_day, event_name, count(*) AS event_count,
       count(*) FILTER (login_user_id IS NULL) AS anonymous_events,
       count(DISTINCT login_user_id) AS user_count,
       count(*) FILTER (nth = 10) AS heavy_users
FROM numbered GROUP BY event_day, event_name
"""

ACTIVITY_QUANTILES = """
WITH users AS (
    SELECT event_name, count(*) AS events
    FROM event_docs WHERE login_user_id IS NOT NULL GROUP BY event_name, login_user_id
), names AS (
    SELECT event_name, list(events ORDER BY events) AS sorted FROM users GROUP BY event_name
)
SELECT event_name, percentile, len(sorted) AS user_count,
       sorted[(percentile * len(sorted) + 99) // 100] AS events_per_user
FROM names, (VALUES (50), (90), (99)) AS percentiles(percentile)
"""

LATENESS_BY_DAY = """
SELECT received_at::DATE AS received_day, count(*) AS docs,
       count(*) - count(event_time) AS no_time,
       count(*) FILTER (event_time > received_at) AS clock_ahead,
       count(*) FILTER (event_time + INTERVAL 1 HOUR < received_at) AS over_an_hour_late,
       count(*) FILTER (event_time + INTERVAL 1 DAY < received_at) AS over_a_day_late,
       min(event_time::DATE) AS earliest_event_day
FROM event_docs GROUP BY received_day
"""

SPELLING_VARIANTS = r"""
WITH texts AS (
    SELECT unnest(['event_name', 'login_user_id', 'commodity_no']) AS field,
           unnest([event_name, login_user_id, event_variable.commodity_no]) AS spelling
    FROM event_docs
), spellings AS (
    SELECT field, spelling, count(*) AS event_count
    FROM texts WHERE spelling IS NOT NULL GROUP BY field, spelling
)
SELECT *, first(spelling) OVER kin AS usual_spelling, first(event_count) OVER kin AS usual_count
FROM spellings
WINDOW kin AS (
    PARTITION BY field, regexp_replace(lower(trim(spelling, ' ')), '(?s)^0+(.)', '\1')
    ORDER BY event_count DESC, spelling
)
QUALIFY row_number() OVER kin > 1
"""

PURCHASE_FUNNEL = """
WITH steps AS (
    SELECT DISTINCT login_user_id AS user_code, event_variable.commodity_no AS item_code,
           event_name, event_time
    FROM event_docs WHERE user_code IS NOT NULL AND item_code IS NOT NULL AND event_time IS NOT NULL
)
SELECT click.item_code, item_id, count(DISTINCT click.user_code) AS click_users,
       count(DISTINCT cart.user_code) AS cart_users, count(DISTINCT sale.user_code) AS order_users
FROM steps AS click
LEFT JOIN (FROM steps WHERE event_name = 'cart_add') AS cart
  ON cart.user_code = click.user_code AND cart.item_code = click.item_code
 AND cart.event_time >= click.event_time
LEFT JOIN (FROM steps WHERE event_name = 'order_submit') AS sale
  ON sale.user_code = cart.user_code AND sale.item_code = cart.item_code
 AND sale.event_time >= cart.event_time
LEFT JOIN saved_goods ON saved_goods.item_code = click.item_code
WHERE click.event_name = 'click_goodsDetails'
GROUP BY ALL
"""

WEEKLY_RETENTION = f"""
WITH {EXPORT_RECORDS_CTE}, activities AS (
    SELECT login_user_id, date_trunc('week', event_time)::DATE AS week,
           min(week) OVER (PARTITION BY login_user_id) AS cohort_week
    FROM (SELECT login_user_id, event_time FROM records
          UNION ALL SELECT login_user_id, event_time FROM event_docs)
    WHERE login_user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT login_user_id) AS cohort_users FROM activities GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
       cohort_users, count(DISTINCT login_user_id) AS active_users,
       active_users / cohort_users AS retention
FROM activities JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_no, cohort_users
"""
