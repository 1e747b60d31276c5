WITH texts AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, text FROM benchmark
    )
),
postings AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
    WHERE doc_id IS NOT NULL
),
windows AS (
    SELECT item, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
shifts(shift) AS (VALUES (-1), (0), (1)),
-- Every start that puts the window's longest word at most one place off.
starts AS (
    SELECT DISTINCT doc_id, item, phrase, place - longest + shift AS before
    FROM (SELECT *, list_grade_up([-length(w) FOR w IN phrase])[1] AS longest FROM windows)
    JOIN postings ON word = phrase[longest], shifts
),
expected AS (
    SELECT *, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS slot FROM starts, shifts
),
matches AS (
    SELECT e.doc_id, item, phrase, before, count(*) FILTER (shift = 0) = len(phrase) AS exact
    FROM expected e
    JOIN postings p ON p.doc_id = e.doc_id AND p.word = e.word AND place = before + slot + shift
    GROUP BY e.doc_id, item, phrase, before
    HAVING count(DISTINCT slot) = len(phrase)
),
hits AS (
    SELECT doc_id, item AS found, exact, unnest(range(before, before + len(phrase))) AS word
    FROM matches
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) FILTER (exact) AS n_hit,
    count(DISTINCT found) FILTER (exact) AS n_items,
    sha256(coalesce(string_agg(DISTINCT found, ',' ORDER BY found) FILTER (exact), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated,
    count(DISTINCT found) - n_items AS n_near_items
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
