"""DuckDB SQL equivalents of the exact census queries, over the ``census_lines`` view."""

_CELLS_CTE = r"""layout AS (
    SELECT unnest(range(1, 16)) AS position,
           unnest(['age', 'workclass', 'fnlwgt', 'education', 'education_num', 'marital_status',
                   'occupation', 'relationship', 'race', 'sex', 'capital_gain', 'capital_loss',
                   'hours_per_week', 'native_country', 'label']) AS field
), texts AS (
    SELECT line_id, file_name, position, field, position IN (1, 3, 5, 11, 12, 13) AS is_number,
           coalesce(trim(string_split(line, ',')[position], ' ' || chr(9)), '') AS text,
           if(is_number, text !~ '^[+-]?\d+$' OR TRY_CAST(text AS INT) IS NULL, text IN ('', '?'))
               AS is_missing
    FROM census_lines, layout WHERE trim(line, ' ') <> ''
), cells AS (
    SELECT *, count(*) FILTER (is_missing AND field <> 'fnlwgt') OVER line AS gaps,
           count(*) FILTER (field = 'label' AND text <> '<=50K') OVER line AS label
    FROM texts WINDOW line AS (PARTITION BY line_id)
), features AS (
    SELECT * FROM cells WHERE gaps = 0 AND field NOT IN ('fnlwgt', 'label')
)"""

_DICTIONARY_CTE = """dictionary AS (
    SELECT field, text, (4 + row_number() OVER (ORDER BY position, text))::INT AS slot,
           count(*) AS row_count, sum(label)::BIGINT AS positive_rows
    FROM defining WHERE NOT is_number GROUP BY position, field, text
), entries AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY NOT is_number, position) - 1 AS nth,
           if(is_number, nth, slot)::INT AS entry_slot,
           (SELECT 5 + count(*) FROM dictionary)::INT AS width
    FROM features LEFT JOIN dictionary USING (field, text)
)"""

CLEAN_ROWS = f"""
WITH {_CELLS_CTE}, lines AS (
    SELECT line_id, label, list(text ORDER BY position) AS f FROM features GROUP BY line_id, label
)
SELECT line_id, f[1]::INT AS age, f[2] AS workclass, f[3] AS education, f[4]::INT AS education_num,
       f[5] AS marital_status, f[6] AS occupation, f[7] AS relationship, f[8] AS race, f[9] AS sex,
       f[10]::INT AS capital_gain, f[11]::INT AS capital_loss, f[12]::INT AS hours_per_week,
       f[13] AS native_country, label::INT AS label
FROM lines
"""

MISSING_VALUES = f"""
WITH {_CELLS_CTE}
SELECT field, count(line_id) AS line_count, count(*) FILTER (is_missing) AS missing_count,
       count(*) FILTER (is_missing AND gaps = 1 AND field <> 'fnlwgt') AS sole_cause
FROM layout LEFT JOIN cells USING (field) GROUP BY field
"""

LABEL_SPELLINGS = f"""
WITH {_CELLS_CTE}
SELECT text AS label_text, label::INT AS label, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS row_share, label = 1 AND text LIKE '<=%' AS suspect
FROM cells WHERE gaps = 0 AND field = 'label' GROUP BY text, label
"""

SLOT_DICTIONARY = f"""
WITH {_CELLS_CTE}, defining AS (SELECT * FROM features), {_DICTIONARY_CTE}
SELECT field, text AS category, slot, row_count, positive_rows FROM dictionary
"""

PREPARED_VECTORS = f"""
WITH {_CELLS_CTE}, defining AS (SELECT * FROM features), {_DICTIONARY_CTE}
SELECT line_id, label::DOUBLE AS label, width, list(entry_slot ORDER BY nth) AS slots,
       list(if(is_number, TRY_CAST(text AS DOUBLE), nth) ORDER BY nth) AS slot_values
FROM entries GROUP BY line_id, label, width
"""

ENCODED_LATER_FILES = f"""
WITH {_CELLS_CTE}, defining AS (SELECT * FROM features WHERE file_name LIKE 'base%'), {_DICTIONARY_CTE}
SELECT line_id, width, list(entry_slot ORDER BY nth) AS slots,
       list(if(is_number, TRY_CAST(text AS DOUBLE), 1) ORDER BY nth) AS slot_values,
       (13 - count(*))::INT AS unseen
FROM entries WHERE file_name NOT LIKE 'base%' AND entry_slot IS NOT NULL GROUP BY line_id, width
"""

FIELD_DRIFT = rf"""
WITH {_CELLS_CTE}, observed AS (
    SELECT field, file_name LIKE 'base%' AS is_base, TRY_CAST(text AS INT)::VARCHAR AS digits,
           CASE WHEN is_number THEN rpad(regexp_extract(digits, '^-?\d'), length(digits)::INT, '0')
                WHEN field = 'label' THEN label::VARCHAR ELSE text END AS value
    FROM cells WHERE gaps = 0 AND field <> 'fnlwgt'
), counts AS (
    SELECT field, value, count(*) FILTER (is_base) AS base, count(*) FILTER (NOT is_base) AS later
    FROM observed GROUP BY field, value
), shares AS (
    SELECT *,
           later / nullif(sum(later) OVER own, 0) - base / nullif(sum(base) OVER own, 0) AS growth
    FROM counts WINDOW own AS (PARTITION BY field)
)
SELECT field, sum(abs(growth)) / 2 AS distance,
       first(value ORDER BY growth DESC, value) FILTER (growth > 0) AS most_grown_value,
       count(*) FILTER (base = 0) AS new_values,
       sum(if(base = 0, later, 0))::BIGINT AS rows_with_new_value
FROM shares GROUP BY field
"""
