WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), positions AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM texts
), matches AS (
    -- Equal words at one distance from each other, numbered by the unbroken run that they belong to.
    SELECT doc_id, a.position, b.position - a.position AS distance,
        a.position - row_number() OVER (PARTITION BY doc_id, b.position - a.position ORDER BY a.position) AS run
    FROM positions AS a JOIN positions AS b USING (doc_id, word)
    WHERE a.position < b.position
), repeats AS (
    SELECT doc_id, unnest([position, position + distance]) AS position,
        count(*) OVER (PARTITION BY doc_id, distance, run) AS length
    FROM matches
), repetition AS (
    SELECT doc_id, count(DISTINCT position) FILTER (length >= 3) AS n_repeat_words,
        count(DISTINCT position) FILTER (length >= 8) AS n_covered_words,
        coalesce(max(length), 0) AS longest_repeat
    FROM documents LEFT JOIN repeats USING (doc_id)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * n_covered_words <= 30 * n_words AND longest_repeat <= 200 AS kept,
    n_covered_words, longest_repeat
FROM texts JOIN repetition USING (doc_id)
