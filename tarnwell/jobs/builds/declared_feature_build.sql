WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
),
specs AS (
    SELECT *, TRY_CAST(fill_value AS DOUBLE) AS fill
    FROM feature_specs
    WHERE entity = 'account' AND contains(feature_template, '{time_window}')
        AND agg_kind IN ('count', 'count_distinct', 'sum', 'avg', 'min', 'max')
        AND input_column IN ('payment_id', 'account_id', 'amount', 'merchant_id')
        AND (filter_column IS NULL OR filter_column IN ('category', 'channel', 'status', 'note'))
),
inputs AS (
    SELECT
        account_id,
        feature_template,
        agg_kind,
        if(isfinite(fill), fill, NULL) AS fill,
        days,
        CASE WHEN age <= to_days(days) AND (filter_column IS NULL OR filter_value = CASE filter_column
            WHEN 'category' THEN p.category WHEN 'channel' THEN channel
            WHEN 'status' THEN status ELSE note END)
        THEN CASE input_column
            WHEN 'payment_id' THEN payment_id WHEN 'account_id' THEN account_id
            WHEN 'amount' THEN amount ELSE merchant_id END
        END AS x
    FROM recent p, specs, (VALUES (14), (30), (90)) AS w(days)
),
results AS (
    SELECT
        account_id,
        feature_template,
        days,
        coalesce(CASE agg_kind
            WHEN 'count' THEN count(x) WHEN 'count_distinct' THEN count(DISTINCT x)
            WHEN 'sum' THEN sum(x) WHEN 'avg' THEN avg(x)
            WHEN 'min' THEN min(x) ELSE max(x) END::DOUBLE, fill) AS value
    FROM inputs
    GROUP BY account_id, feature_template, days, agg_kind, fill
)
SELECT
    account_id,
    feature_template,
    max(value) FILTER (days = 14) AS value_14d,
    max(value) FILTER (days = 30) AS value_30d,
    max(value) FILTER (days = 90) AS value_90d
FROM results
GROUP BY ALL
