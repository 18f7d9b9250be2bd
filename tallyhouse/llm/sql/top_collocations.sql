WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), occurrences AS (
    SELECT lang, unnest([w[i : i + k - 1] FOR i IN range(1, len(w) - k + 2)]) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces), range(1, 4) t(k)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), sizes AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY ALL
), candidates AS (
    FROM counts WHERE len(words) > 1 AND f >= 10
), inner_pairs AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        FROM inner_pairs p WHERE p.lang = c.lang AND p.words = c.words AND 100 * p.f >= 50 * c.f)
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
           ((1000000::HUGEINT * a * a) // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN sizes USING (lang) QUALIFY rank <= 2000
