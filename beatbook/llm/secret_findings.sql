-- The generic rules alone. A match starts after the gaps and the matches before it.
WITH rules(rank, kind, pattern, part, least_length) AS (
    VALUES
        (1, 'assign', '([pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]'
            || '|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])'
            || '["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2, 8),
        (2, 'access', 'AKIA[A-Z0-9]+', 0, 16),
        (3, 'hex', '[0-9a-f]+', 0, 32)
),
pieces AS (
    SELECT doc_id, rank, kind, pattern, part, least_length,
        unnest(regexp_extract_all(text, pattern)) AS found,
        unnest(regexp_split_to_array(text, pattern)) AS gap,
        generate_subscripts(regexp_extract_all(text, pattern), 1) AS place
    FROM documents, rules
),
findings AS (
    SELECT doc_id, rank, kind, length(found) AS size,
        sum(length(gap) + length(found)) OVER (PARTITION BY doc_id, rank ORDER BY place) AS finish,
        CASE WHEN part = 2 THEN regexp_replace(found, pattern, '\2') ELSE found END AS value,
        least_length
    FROM pieces
    WHERE found IS NOT NULL
),
listed AS (
    SELECT doc_id,
        count(*) FILTER (kind = 'assign') AS n_assign,
        count(*) FILTER (kind = 'access') AS n_access,
        count(*) FILTER (kind = 'hex') AS n_hex,
        coalesce(
            string_agg(kind || ':' || finish - size || ':' || finish, ',' ORDER BY finish - size, rank),
            ''
        ) AS spans
    FROM documents LEFT JOIN (FROM findings WHERE length(value) >= least_length) USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, n_assign, n_access, n_hex, sha256(spans) AS base_sha256, spans FROM listed
