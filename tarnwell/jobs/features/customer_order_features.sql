WITH placed AS (
    SELECT
        o_custkey,
        count(*) FILTER (age <= INTERVAL 14 DAY) AS orders_14d,
        count(*) FILTER (age <= INTERVAL 30 DAY) AS orders_30d,
        count(*) FILTER (age <= INTERVAL 90 DAY) AS orders_90d,
        sum(o_totalprice) FILTER (age <= INTERVAL 14 DAY AND isfinite(o_totalprice)) AS spend_14d,
        sum(o_totalprice) FILTER (age <= INTERVAL 30 DAY AND isfinite(o_totalprice)) AS spend_30d,
        sum(o_totalprice) FILTER (age <= INTERVAL 90 DAY AND isfinite(o_totalprice)) AS spend_90d
    FROM (SELECT *, TIMESTAMP '2001-01-01' - o_orderdate AS age FROM orders)
    WHERE o_custkey IS NOT NULL AND age > INTERVAL 0 DAY AND age <= INTERVAL 90 DAY
    GROUP BY o_custkey
),
shipped AS (
    SELECT
        o_custkey,
        count(*) FILTER (age <= INTERVAL 14 DAY) AS lines_14d,
        count(*) FILTER (age <= INTERVAL 30 DAY) AS lines_30d,
        count(*) FILTER (age <= INTERVAL 90 DAY) AS lines_90d
    FROM (SELECT *, TIMESTAMP '2001-01-01' - l_shipdate AS age FROM lineitem)
    JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND age > INTERVAL 0 DAY AND age <= INTERVAL 90 DAY
    GROUP BY o_custkey
)
SELECT
    o_custkey,
    TIMESTAMP '2001-01-01' AS timestamp,
    coalesce(orders_14d, 0) AS orders_14d,
    coalesce(orders_30d, 0) AS orders_30d,
    coalesce(orders_90d, 0) AS orders_90d,
    coalesce(spend_14d, 0) AS spend_14d,
    coalesce(spend_30d, 0) AS spend_30d,
    coalesce(spend_90d, 0) AS spend_90d,
    coalesce(lines_14d, 0) AS shipped_lines_14d,
    coalesce(lines_30d, 0) AS shipped_lines_30d,
    coalesce(lines_90d, 0) AS shipped_lines_90d
FROM placed
FULL JOIN shipped USING (o_custkey)
