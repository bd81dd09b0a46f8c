"""DuckDB SQL for the people queries, run against a ``people_lines`` view."""

_OBJECTS_CTE = """objects AS (
    SELECT line_id, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END AS doc
    FROM people_lines
    WHERE trim(line, ' ') <> ''
)"""

_PEOPLE_CTE = f"""{_OBJECTS_CTE}, people AS (
    SELECT line_id,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
           CASE WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.age' AS BIGINT) END AS age
    FROM objects
)"""

PEOPLE_BY_AGE = (
    f"WITH {_PEOPLE_CTE} SELECT age, count(*) AS people FROM people GROUP BY age"
)

DISTINCT_NAMES = f"WITH {_PEOPLE_CTE} SELECT DISTINCT name FROM people"

AGE_NEXT_YEAR = f"""
WITH {_PEOPLE_CTE}
SELECT line_id, name, TRY_CAST(age::HUGEINT + 1 AS BIGINT) AS next_age FROM people
"""

MEMBER_TYPES = f"""
WITH {_OBJECTS_CTE}, members AS (
    SELECT field, json_type(doc, '/' || field) AS type
    FROM (SELECT doc, unnest(json_keys(doc)) AS field FROM objects)
    UNION ALL
    SELECT '_corrupt_record', 'VARCHAR' FROM objects WHERE doc IS NULL
), kinds AS (
    SELECT field,
           CASE type WHEN 'NULL' THEN NULL WHEN 'UBIGINT' THEN 'bigint' WHEN 'OBJECT' THEN 'struct'
                     WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind
    FROM members
)
SELECT field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS present, count(kind) AS filled
FROM kinds GROUP BY field
"""
