"""DuckDB SQL equivalent of ``collocations.mine_collocations`` with default settings, over the ``documents`` table."""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS piece_no, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^.,;:!?\x0A-\x0D]+')) AS piece
          FROM documents)
), placed AS (
    SELECT lang, w1, lead(w1) OVER piece AS w2, lead(w1, 2) OVER piece AS w3
    FROM (SELECT piece_no, lang, unnest(words) AS w1, generate_subscripts(words, 1) AS place FROM pieces)
    WINDOW piece AS (PARTITION BY piece_no ORDER BY place)
), occurrences AS (
    SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM placed
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f FROM occurrences WHERE phrase IS NOT NULL GROUP BY ALL
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE f >= 10), range(1, 3) ks (k)
    WHERE k < len(words)
), with_head AS MATERIALIZED (
    SELECT c.*, f AS l FROM cuts c JOIN counts h ON h.lang = c.lang AND h.phrase = head
), weakest AS (
    SELECT c.lang, c.phrase, a, l, f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * f))::BIGINT AS score
    FROM with_head c JOIN counts t ON t.lang = c.lang AND t.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), parts AS (
    SELECT lang, unnest([head, rest]) AS phrase, a AS longer FROM cuts
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest w JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (SELECT 1 FROM parts p WHERE p.lang = w.lang AND p.phrase = w.phrase AND 100 * longer >= 50 * a)
QUALIFY rank <= 2000
"""
