WITH positions AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS position, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS phrase
    FROM positions
), counted AS (
    SELECT *, position + 34 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows
), marked AS (
    SELECT doc_id, position, word, bool_or(recurs) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
