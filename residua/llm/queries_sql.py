"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

PHRASE_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(string_split_regex(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered),
occurrences AS (
    SELECT lang, unnest([words[start:start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS words
    FROM pieces, range(1, 5) AS widths(width)),
frequent AS (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30),
candidates AS (SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM frequent WHERE len(words) > 1),
whole AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND 100 * longer.a >= 80 * c.a
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
scored AS (
    SELECT w.lang, phrase, a, front.f AS l, back.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM whole w
    JOIN frequent front ON front.lang = w.lang AND front.words = w.words[:k]
    JOIN frequent back ON back.lang = w.lang AND back.words = w.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY w.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part,
        concat(if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step, filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
fates AS (
    SELECT *, coalesce([s FOR s IN range(1, 6) IF contains(fails, filter_order[s])][1], 6) AS gone_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps),
counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(gone_at > step, n, 0))::BIGINT AS kept,
        sum(if(gone_at = step, n, 0))::BIGINT AS removed,
        sum(if(gone_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
        sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(gone_at = step AND is_good, n, 0))::BIGINT AS good_lost,
        sum(if(gone_at = step AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
