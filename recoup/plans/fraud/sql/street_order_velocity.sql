-- Every order against all orders to its street in the last 30 days, itself included.
WITH dated AS (
    SELECT transactionid, ship_to, paid_from, min(orderdate) AS orderdate
    FROM ${orders_with_fraud} AS orders
    JOIN shipments USING (transactionid)
    WHERE orderdate >= DATE '2000-01-01' AND ship_to IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.transactionid, own.orderdate, count(*) - 1 AS recent_orders,
    count(*) FILTER (other.paid_from <> own.paid_from) AS other_card_orders
FROM dated AS own
JOIN dated AS other
    ON other.ship_to = own.ship_to AND own.orderdate - other.orderdate BETWEEN 0 AND 29
GROUP BY ALL
