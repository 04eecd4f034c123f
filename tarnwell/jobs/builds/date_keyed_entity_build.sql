WITH lines AS (
    SELECT l_suppkey AS supplier_id, l_shipdate::DATE AS day, l_returnflag,
        CASE WHEN isfinite(l_quantity) THEN l_quantity END AS quantity
    FROM lineitem
    WHERE l_suppkey IS NOT NULL
), spine AS (
    SELECT supplier_id, day - 5 AS as_of_date
    FROM lines
    WHERE l_returnflag = 'R' AND day >= DATE '2000-01-01' AND day < DATE '2022-01-01'
    UNION
    SELECT supplier_id, DATE '2001-01-01'
    FROM lines
    WHERE day >= DATE '2001-01-01' - 90 AND day < DATE '2001-01-01'
)
SELECT spine.*,
    count(*) FILTER (day >= as_of_date - 14) AS lines_14d,
    count(*) FILTER (day >= as_of_date - 30) AS lines_30d,
    count(*) FILTER (day >= as_of_date - 90) AS lines_90d,
    coalesce(sum(quantity) FILTER (day >= as_of_date - 14), 0) AS quantity_14d,
    coalesce(sum(quantity) FILTER (day >= as_of_date - 30), 0) AS quantity_30d,
    coalesce(sum(quantity) FILTER (day >= as_of_date - 90), 0) AS quantity_90d
FROM spine LEFT JOIN lines
    ON lines.supplier_id = spine.supplier_id AND day >= as_of_date - 90 AND day < as_of_date
GROUP BY ALL
