"""DuckDB SQL for the default logistic model's queries, run against a ``labeled_points`` view."""

_SCORED_CTE = """scored AS (
    SELECT *,
           CASE WHEN len(features) = 3 AND len([x FOR x IN features IF isfinite(x)]) = 3
                THEN -1.4873 * features[1] + 1.1094 * features[2] + 0.2831 * features[3] - 1.0412
           END AS z,
           1 / (1 + exp(-z)) AS probability, (probability > 0.55)::DOUBLE AS prediction
    FROM labeled_points
), usable AS (
    SELECT * FROM scored WHERE z IS NOT NULL AND class_label IN (0, 1)
)"""

POINT_SCORES = (
    f"WITH {_SCORED_CTE} SELECT point_id, probability, prediction FROM scored"
)

MODEL_QUALITY = f"""
WITH {_SCORED_CTE}, ranked AS (
    SELECT *, if(class_label = 1, -z, z) AS against,
           rank() OVER (PARTITION BY data_set ORDER BY z)
               + (count(*) OVER (PARTITION BY data_set, z) - 1) / 2 AS mean_rank
    FROM usable
)
SELECT data_set, count(*) AS point_count, avg((prediction = class_label)::DOUBLE) AS accuracy,
       avg(if(against > 40, against, ln(1 + exp(against)))) AS log_loss,
       (sum(mean_rank * class_label) - sum(class_label) * (sum(class_label) + 1) / 2)
           / nullif(sum(class_label) * sum(1 - class_label), 0) AS roc_area
FROM ranked GROUP BY data_set
"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED_CTE}, decided AS (
    SELECT step::INT AS threshold_percent, probability > step / 100 AS says,
           class_label = 1 AS truth
    FROM range(5, 100, 5) AS steps(step) LEFT JOIN usable ON data_set = 'test'
)
SELECT threshold_percent,
       count(*) FILTER (says AND truth) AS true_positives,
       count(*) FILTER (says AND NOT truth) AS false_positives,
       count(*) FILTER (NOT says AND NOT truth) AS true_negatives,
       count(*) FILTER (NOT says AND truth) AS false_negatives,
       avg((says = truth)::DOUBLE) AS accuracy
FROM decided GROUP BY threshold_percent
"""

CALIBRATION = f"""
WITH {_SCORED_CTE}
SELECT least(floor(probability * 10) + 1, 10)::INT AS bin_no, count(*) AS point_count,
       avg(probability) AS mean_probability, avg(class_label) AS positive_share
FROM usable WHERE data_set = 'test' GROUP BY bin_no
"""
