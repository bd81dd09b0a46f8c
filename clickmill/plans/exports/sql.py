"""DuckDB SQL equivalents of the export queries, over the ``export_lines`` view."""

TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_FIELD_PATTERN = r'(?:"((?:\\.|[^"])*)"?|([^,]*))'
_RECORD_PATTERN = f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?(?:,{_FIELD_PATTERN})?(?:,{_FIELD_PATTERN})?"

EXPORT_RECORDS_CTE = rf"""matches AS (
    SELECT line_id, file_name,
           regexp_extract(line, '{_RECORD_PATTERN}', ['q1', 'p1', 'q2', 'p2', 'q3', 'p3', 'q4', 'p4']) AS m
    FROM export_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
), fields AS (
    SELECT line_id, file_name,
           nullif(regexp_replace(m.q1, '\\(["\\])', '\1', 'g') || m.p1, '') AS time_text,
           nullif(regexp_replace(m.q2, '\\(["\\])', '\1', 'g') || m.p2, '') AS login_user_id,
           nullif(regexp_replace(m.q3, '\\(["\\])', '\1', 'g') || m.p3, '') AS event_name,
           nullif(regexp_replace(m.q4, '\\(["\\])', '\1', 'g') || m.p4, '') AS event_variable,
           CASE WHEN json_valid(event_variable) THEN event_variable END AS doc
    FROM matches
), records AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '{TIME_PATTERN}')
                THEN TRY_CAST(time_text AS TIMESTAMP) END AS event_time,
           CASE WHEN json_type(doc, '$.commodity_no') = 'VARCHAR'
                THEN doc ->> '$.commodity_no' END AS commodity_no
    FROM fields
)"""

TYPED_EVENTS = f"""
WITH {EXPORT_RECORDS_CTE}
SELECT line_id, event_time, login_user_id, event_name, event_variable, commodity_no FROM records
"""

VIDEO_EVENTS = f"""
WITH {EXPORT_RECORDS_CTE}
SELECT line_id, event_time, login_user_id, event_name, event_variable
FROM records WHERE event_name = 'ugc_video'
"""

REPORT_SUMMARY = f"""
WITH {EXPORT_RECORDS_CTE}, totals AS (
    SELECT 'top_users' AS section, login_user_id AS label, count(*) AS total
    FROM records GROUP BY login_user_id
    UNION ALL
    SELECT 'top_events', event_name, count(*) FROM records GROUP BY event_name
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY total DESC, label NULLS FIRST)::INT AS rank,
       label, total
FROM totals QUALIFY rank <= 100
UNION ALL
SELECT 'heavy_users', 1, NULL, count(*) FROM totals WHERE section = 'top_users' AND total >= 10
UNION ALL
SELECT 'video_events', 1, NULL, count(*) FROM records WHERE event_name = 'ugc_video'
"""

COLUMN_TYPES = rf"""
WITH {EXPORT_RECORDS_CTE}, cells AS (
    SELECT file_name, unnest(['time', 'loginUserId', 'eventName', 'eventVariable']) AS field,
           unnest([time_text, login_user_id, event_name, event_variable]) AS text
    FROM records
), types AS (
    SELECT file_name, field, count(text) AS filled,
           CASE count(text)
               WHEN 0 THEN 'string'
               WHEN count(TRY_CAST(text AS INT)) FILTER (text ~ '^[+-]?\d+$') THEN 'int'
               WHEN count(TRY_CAST(text AS BIGINT)) FILTER (text ~ '^[+-]?\d+$') THEN 'bigint'
               WHEN count(*) FILTER (text ~ '^[+-]?\d+(\.\d+)?$') THEN 'double'
               WHEN count(TRY_CAST(text AS TIMESTAMP)) FILTER (text ~ '^{TIME_PATTERN}$')
                   THEN 'timestamp'
               ELSE 'string' END AS type
    FROM cells GROUP BY GROUPING SETS ((file_name, field), (field))
)
SELECT file.file_name, field, file.filled, file.type AS file_type, folder.type AS folder_type
FROM types file JOIN types folder USING (field)
WHERE file.file_name IS NOT NULL AND folder.file_name IS NULL
"""
