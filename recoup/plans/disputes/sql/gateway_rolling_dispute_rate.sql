-- Each gateway's orders and first disputes within 30 days of every active day.
WITH sales AS (
    SELECT sale, min(orderdate) AS orderdate, first(gateway ORDER BY orderdate, gateway) AS gateway
    FROM ${shipped_sales}
    GROUP BY sale
),
events AS (
    SELECT gateway, orderdate AS report_date, false AS disputed FROM sales
    UNION ALL
    SELECT gateway, CAST(min(receivedate) AS DATE), true
    FROM sales JOIN ${invoiced_notices} AS notice USING (sale)
    WHERE receivedate IS NOT NULL
    GROUP BY sale, gateway
),
counted AS (
    SELECT DISTINCT
        gateway, report_date,
        count(*) FILTER (NOT disputed) OVER recent AS orders_30d,
        count(*) FILTER (disputed) OVER recent AS disputes_30d
    FROM events
    WINDOW recent AS (PARTITION BY gateway ORDER BY report_date RANGE INTERVAL 29 DAY PRECEDING)
)
SELECT *, disputes_30d / nullif(orders_30d, 0) AS dispute_rate FROM counted
