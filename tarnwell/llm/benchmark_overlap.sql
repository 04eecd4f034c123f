WITH texts AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), windows AS (
    SELECT item, least(len(words), 10) AS width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda start: array_to_string(words[start:start + width - 1], ' ')
    )) AS phrase
    FROM texts
    WHERE item IS NOT NULL AND len(words) > 0
), positions AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM texts WHERE item IS NULL
), phrases AS (
    SELECT doc_id, position, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY position ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM positions, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(position, position + width)) AS position
        FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item IS NULL
