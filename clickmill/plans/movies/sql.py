"""DuckDB SQL for the rating queries with exact results, run against a ``rating_lines`` view."""

_RATINGS_CTE = r"""typed AS (
    SELECT *, string_split(line, '::') AS f,
           if(f[1] ~ '^[+-]?\d+$', TRY_CAST(f[1] AS INT), NULL) AS user_id,
           if(f[2] ~ '^[+-]?\d+$', TRY_CAST(f[2] AS INT), NULL) AS movie_id,
           if(f[3] ~ '^[+-]?\d+(\.\d+)?$', TRY_CAST(f[3] AS FLOAT), NULL) AS rating,
           if(f[4] ~ '^[+-]?\d+$', TRY_CAST(f[4] AS BIGINT), NULL) AS rated_seconds
    FROM rating_lines
), checked AS (
    SELECT *, CASE WHEN len(f) <> 4 THEN 'field_count' WHEN user_id IS NULL THEN 'user'
                   WHEN movie_id IS NULL THEN 'movie'
                   WHEN rating IS NULL OR isinf(rating) THEN 'rating'
                   WHEN rated_seconds IS NULL THEN 'seconds' END AS reason
    FROM typed
), ratings AS (
    SELECT line_id, user_id, movie_id, rating, rated_seconds FROM checked WHERE reason IS NULL
)"""

PARSED_RATINGS = f"WITH {_RATINGS_CTE} SELECT * FROM ratings"

REJECTED_LINES = f"""
WITH {_RATINGS_CTE} SELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL
"""

FILE_LOAD_OUTCOMES = f"""
WITH {_RATINGS_CTE}
SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       if(bad_lines = 0, 'loaded', 'failed') AS status,
       if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM checked GROUP BY file_name
"""

LATEST_RATINGS = f"""
WITH {_RATINGS_CTE}
SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating, rated_seconds, line_id
FROM ratings ORDER BY rated_seconds DESC, line_id DESC
"""

MEAN_BASELINE_ERRORS = f"""
WITH {_RATINGS_CTE}, sides AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_seconds DESC, line_id DESC) > 1
                  AS trains
    FROM ratings
), means AS (
    SELECT rating, trains,
           [avg(rating) FILTER (trains) OVER (),
            avg(rating) FILTER (trains) OVER (PARTITION BY user_id),
            avg(rating) FILTER (trains) OVER (PARTITION BY movie_id)] AS predictions
    FROM sides
)
SELECT predictor, count(rating) AS test_rows, count(predictions[position]) AS scored_rows,
       sqrt(avg(pow(rating - predictions[position], 2))) AS rmse
FROM (VALUES ('global_mean', 1), ('user_mean', 2), ('movie_mean', 3)) AS p(predictor, position)
LEFT JOIN means ON NOT trains
GROUP BY predictor
"""
