WITH worded AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS n FROM worded
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[n:n + size - 1] AS phrase
    FROM placed WHERE item_id IS NOT NULL AND len(phrase) = size
), hits AS (
    SELECT doc_id, windows.item_id, unnest(range(n, n + size)) AS word
    FROM (
        SELECT doc_id, n, size, words[n:n + size - 1] AS phrase
        FROM placed, (SELECT DISTINCT size FROM windows)
    ) JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
