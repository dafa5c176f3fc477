"""DuckDB SQL equivalent of ``filter_audit.audit_filters`` with default settings, over ``documents`` and ``labels``."""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) letters (letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part,
           concat(CASE WHEN len(words) < 200 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS harmful
    FROM texts
), steps AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) numbers (step) WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INTEGER AS step,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND harmful) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
