WITH split AS (
    SELECT
        file_name,
        line,
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*)){6}') AS has_six_fields,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)
        ] AS f
    FROM payment_csv
    WHERE line NOT IN ('', 'payment_id,account_id,event_time,amount,category,note')
),
typed AS (
    SELECT
        *,
        if(regexp_full_match(f[1], '[+-]?\d+'), TRY_CAST(f[1] AS BIGINT), NULL) AS payment_id,
        if(regexp_full_match(f[2], '[+-]?\d+'), TRY_CAST(f[2] AS BIGINT), NULL) AS account_id,
        if(regexp_full_match(f[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            try_strptime(f[3], '%Y-%m-%d %H:%M:%S'), NULL) AS event_time,
        if(regexp_full_match(f[4], '[+-]?\d+'), TRY_CAST(f[4] AS INTEGER), NULL) AS amount,
        f[5] AS category,
        f[6] AS note
    FROM split
),
classified AS (
    SELECT
        *,
        CASE
            WHEN NOT has_six_fields THEN 'field_count'
            WHEN f[1] IS NOT NULL AND payment_id IS NULL
                OR f[2] IS NOT NULL AND account_id IS NULL
                OR f[3] IS NOT NULL AND event_time IS NULL
                OR f[4] IS NOT NULL AND amount IS NULL THEN 'bad_value'
            WHEN payment_id IS NULL OR account_id IS NULL OR event_time IS NULL
                THEN 'missing_required'
        END AS reason
    FROM typed
)
SELECT file_name, line, reason FROM classified WHERE reason IS NOT NULL
