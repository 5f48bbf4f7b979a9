WITH kinds (nth, kind, pattern, part, shortest) AS (VALUES
    (1, 'assign', '([Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]'
        || '|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2, 8),
    (2, 'access', 'AKIA[A-Z0-9]+', 0, 16),
    (3, 'hex', '[0-9a-f]{32,}', 0, 32)
), cut AS (
    SELECT doc_id, kinds.*,
        regexp_extract_all(text, pattern) AS matches, regexp_split_to_array(text, pattern) AS gaps,
        regexp_extract_all(text, pattern, part) AS parts
    FROM documents, kinds
), placed AS (
    SELECT doc_id, nth, kind, length(matches[n]) AS size,
        length(array_to_string(gaps[1:n] || matches[1:n - 1], '')) AS start
    FROM (SELECT *, unnest(range(1, len(matches) + 1)) AS n FROM cut)
    WHERE length(parts[n]) >= shortest
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(
        string_agg(kind || ':' || start || ':' || start + size, ',' ORDER BY start, nth), ''
    )) AS base_sha256
FROM documents LEFT JOIN placed USING (doc_id)
GROUP BY doc_id
