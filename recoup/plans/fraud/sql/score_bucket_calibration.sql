-- Mean score and true fraud rate per score bucket.
SELECT
    pfraud_ceiling, count(*) AS orders, count(*) FILTER (fraud) AS fraud_orders,
    fraud_orders / orders AS fraud_rate, avg(pfraud) AS mean_score,
    CAST(coalesce(sum(amount) FILTER (fraud), 0) AS DECIMAL(28, 2)) AS fraud_amount
FROM ${orders_with_fraud}
GROUP BY pfraud_ceiling
