WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), words AS (
    SELECT doc_id, number, len(own) AS size, unnest(own) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(line, '[^ \t\r]+')) AS own FROM lines)
), removed AS (
    SELECT DISTINCT a.doc_id, a.number, true AS goes
    FROM words AS a JOIN words AS b USING (word)
    WHERE (b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.number < a.number)
        AND 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.doc_id, a.number, a.size, b.doc_id, b.number, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), results AS (
    SELECT doc_id, count(number) AS n_lines, count(goes) AS n_removed,
        coalesce(list(number::INTEGER ORDER BY number) FILTER (goes), []) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), min(text[:0])) AS kept
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT * EXCLUDE (kept), length(kept) AS kept_chars, sha256(kept) AS kept_sha256 FROM results
