"""DuckDB reference implementation of ``backoff.score_documents`` with default arguments, over ``documents``."""

BACKOFF_SCORES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT *, lag(w3) OVER so_far AS w2, lag(w3, 2) OVER so_far AS w1
    FROM words WINDOW so_far AS (PARTITION BY row_no ORDER BY place)
), counts AS (
    SELECT row_no, place,
           count(*) OVER () - count(*) OVER (PARTITION BY row_no) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, row_no) AS c1,
           count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, row_no) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY w1, w2, w3, row_no) AS c3
    FROM ngrams
), scores AS (
    SELECT row_no, c1,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER so_far
                WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER so_far
                ELSE pow(0.4, least(place, 3) - 1) * greatest(c1, 0.4) / greatest(c0, 1)
           END AS score
    FROM counts WINDOW so_far AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown,
       coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM split LEFT JOIN scores USING (row_no)
GROUP BY row_no, doc_id
"""
