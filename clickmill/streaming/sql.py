"""DuckDB SQL for the streaming jobs' final results, using views named after the source tables."""

from clickmill.plans.exports.sql import TIME_PATTERN
from clickmill.plans.serving.sql import SCORES_CTE

_RECORDS = """deliveries AS (
    SELECT * FROM topic_records WHERE topic IN ('spark-topic-1', 'spark-topic-2')
), records AS (
    SELECT DISTINCT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS doc FROM deliveries
), events AS (
    SELECT topic, partition_no, msg_offset, appended_at,
           [if(json_type(doc, path) = 'VARCHAR', doc ->> path, NULL)
            FOR path IN ['$.time', '$.loginUserId', '$.eventName', '$.eventVariable.commodity_no']]
               AS member
    FROM records WHERE json_type(doc) = 'OBJECT'
), clicks AS (
    SELECT topic, partition_no, msg_offset, appended_at,
           member[2] AS user_code, member[4] AS item_code
    FROM events
    WHERE member[3] = 'click_goodsDetails' AND member[2] IS NOT NULL AND member[4] IS NOT NULL
)"""

ARCHIVED_LINES = f"""
WITH {_RECORDS}
SELECT line, count(*) AS copies
FROM (SELECT unnest(string_split(msg_value, chr(10))) AS line FROM deliveries) GROUP BY line
"""

RECORDS_PER_PERIOD = f"""
WITH {_RECORDS}, periods AS (
    SELECT time_bucket(INTERVAL 10 SECONDS, appended_at) AS batch_start, count(*) AS record_count
    FROM deliveries GROUP BY ALL
)
SELECT *, coalesce(
    date_diff('second', lag(batch_start) OVER (ORDER BY batch_start), batch_start) // 10 - 1, 0
) AS empty_before
FROM periods
"""

OFFSET_PROGRESS = f"""
WITH {_RECORDS}
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS record_count, count(*) - record_count AS redelivered,
       last_offset - first_offset + 1 - record_count AS missing_offsets
FROM deliveries GROUP BY topic, partition_no
"""

RECORD_DESTINATIONS = f"""
WITH {_RECORDS}
SELECT topic, partition_no, msg_offset, msg_value,
       if(json_type(doc) IN ('OBJECT', 'ARRAY'), 'accepted', 'rejected') AS destination
FROM records
"""

LANDED_EVENTS = f"""
WITH {_RECORDS}
SELECT topic, partition_no, msg_offset, appended_at::DATE AS appended_day,
       if(member[1] ~ '^{TIME_PATTERN}$', TRY_CAST(member[1] AS TIMESTAMP), NULL) AS event_time,
       member[2] AS login_user_id, member[3] AS event_name, member[4] AS commodity_no
FROM events
"""

RECORDS_AFTER_BACKLOG = f"""
WITH {_RECORDS}
SELECT topic, partition_no, msg_offset, msg_key, msg_value FROM records
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (appended_at < TIMESTAMP '2024-04-02 00:00:00')
                 OVER (PARTITION BY topic, partition_no),
    true
)
"""

CLICK_RATINGS = f"""
WITH {_RECORDS}
SELECT user_code, item_code, count(*) AS rating, max(appended_at) AS last_appended_at
FROM clicks GROUP BY user_code, item_code
"""

CLICK_ANSWERS = f"""
WITH {_RECORDS}, {SCORES_CTE}
SELECT DISTINCT ON (topic, partition_no, msg_offset)
       topic, partition_no, msg_offset, c.user_code, c.item_code, item_id AS next_item_id, score
FROM clicks c
LEFT JOIN goods_lists l ON l.user_code = c.user_code AND l.item_code IS DISTINCT FROM c.item_code
ORDER BY rank
"""

FIRST_TOKENS_PER_PERIOD = """
SELECT time_bucket(INTERVAL 10 SECONDS, arrived_at) AS batch_start,
       split_part(line, ' ', 1) AS token, count(*) AS line_count
FROM log_lines GROUP BY ALL
"""

TOP_TOKENS = """
WITH totals AS (
    SELECT split_part(line, ' ', 1) AS token, count(*) AS line_count,
           max(arrived_at) AS last_arrived_at
    FROM log_lines GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY line_count DESC, token)::INT AS rank, *
FROM totals QUALIFY rank <= 100
"""

HOURLY_EVENT_COUNTS = """
SELECT date_trunc('hour', event_time) AS hour_start, event_name, count(*) AS event_count,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM event_docs GROUP BY ALL
"""

TENTH_EVENTS = """
SELECT login_user_id, doc_id AS tenth_doc_id, received_at AS reached_at FROM event_docs
QUALIFY row_number() OVER (PARTITION BY login_user_id ORDER BY received_at, doc_id) = 10
"""

SESSIONS = """
WITH events AS (
    SELECT *, event_time - lag(event_time) OVER in_order > INTERVAL 30 MINUTE AS opens
    FROM event_docs WHERE login_user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY login_user_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY login_user_id ORDER BY event_time) AS visit
    FROM events
)
SELECT login_user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_name = 'click_goodsDetails') AS goods_clicks
FROM numbered GROUP BY login_user_id, visit
"""
