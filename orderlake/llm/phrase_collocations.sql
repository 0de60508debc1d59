-- Each language's best phrases of two to four words, from a count of every run of up to four words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
placed AS (
    SELECT lang, [unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:])] AS ahead FROM split
),
counted AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f FROM placed, range(1, 5) AS sizes(size)
    WHERE ahead[size] IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT lang, words, f AS a FROM counted WHERE len(words) > 1 AND f >= 30),
surrounded AS (
    SELECT lang, words[head:tail] AS words, max(a) AS longer
    FROM candidates, range(1, 4) AS heads(head), range(2, 5) AS tails(tail)
    WHERE head < tail AND tail <= len(candidates.words) AND tail - head + 1 < len(candidates.words)
    GROUP BY ALL
),
weakest_cuts AS (
    SELECT whole.*, front.f AS l, back.f AS r, (2000000 * a::HUGEINT // (front.f + back.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) AS whole
    JOIN counted AS front ON front.lang = whole.lang AND front.words = whole.words[:cut]
    JOIN counted AS back ON back.lang = whole.lang AND back.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM weakest_cuts LEFT JOIN surrounded USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN totals USING (lang)
QUALIFY rank <= 2000
