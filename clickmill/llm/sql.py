"""DuckDB SQL versions of the exact corpus queries. They use brute force and suit test data only."""

_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_CASE}), '[^\x20\x09-\x0D]+')"

URL_RULE_MATCHES = f"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_LOWER_CASE}) AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, len(rule_host || rule_path)) AS rule
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""

REPEATED_BYTES = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, start, md5_number(data[start + 1 : start + 200]) AS content
    FROM (SELECT doc_id, data, unnest(range(n_bytes - 199)) AS start FROM texts)
), repeated AS (
    SELECT doc_id, start FROM windows
    WHERE content IN (SELECT content FROM windows GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT doc_id, n_bytes FROM texts
), gaps AS (
    SELECT doc_id, start AS gap_stop,
           coalesce(lag(start) OVER (PARTITION BY doc_id ORDER BY start) + 200, 0) AS gap_start,
           start = max(start) OVER (PARTITION BY doc_id) AS is_last
    FROM repeated QUALIFY gap_start = 0 OR gap_start < gap_stop OR is_last
)
SELECT doc_id, n_bytes, (n_bytes - sum(gap_stop - gap_start))::BIGINT AS n_removed,
       count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(hex(data[gap_start + 1 : gap_stop]), '' ORDER BY gap_start)))
           AS kept_sha256
FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id, n_bytes
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors AS query, vectors AS other
    WHERE query.vec_id % 20 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first : first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reachable JOIN links ON source = other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reachable JOIN sets USING (doc_id) GROUP BY doc_id, n_shingles
"""
