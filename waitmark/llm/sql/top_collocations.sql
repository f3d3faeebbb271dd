WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents,
         unnest(regexp_split_to_array(
             translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
         )) AS split(piece)
), counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM pieces, range(1, 4) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS starts(start)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), enclosed AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT lang, words, a, cut, words[:cut] AS head, words[cut + 1:] AS tail
    FROM candidates, unnest(range(1, len(words))) AS places(cut)
    WHERE NOT EXISTS (
        FROM enclosed
        WHERE enclosed.lang = candidates.lang AND enclosed.words = candidates.words
          AND 100 * enclosed.a >= 50 * candidates.a
    )
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, heads.f AS l, tails.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.words = head
    JOIN counts AS tails ON tails.lang = cuts.lang AND tails.words = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
