WITH notices (label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])
), worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, label, n
    FROM (SELECT *, unnest(range(len(words))) AS n FROM worded)
    JOIN notices ON words[n + 1] = phrase[1] AND words[n + 1:n + len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(n) AS n_base,
    min(n) AS first_word, max(n) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id
