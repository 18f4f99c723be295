-- Running totals from the highest score down; equal scores go together.
WITH blocked AS (
    SELECT DISTINCT
        pfraud AS threshold,
        count(*) OVER downwards AS blocked,
        count(*) FILTER (fraud) OVER downwards AS blocked_fraud,
        sum(amount) FILTER (fraud) OVER downwards AS fraud_sum,
        sum(amount) FILTER (NOT fraud) OVER downwards AS good_sum,
        count(*) FILTER (fraud) OVER () AS all_fraud
    FROM ${orders_with_fraud}
    WHERE pfraud IS NOT NULL
    WINDOW downwards AS (ORDER BY pfraud DESC)
)
SELECT
    threshold, blocked, blocked_fraud,
    CAST(coalesce(fraud_sum, 0) AS DECIMAL(28, 2)) AS fraud_amount,
    CAST(coalesce(good_sum, 0) AS DECIMAL(28, 2)) AS good_amount,
    blocked_fraud / blocked AS hit_rate, blocked_fraud / nullif(all_fraud, 0) AS recall
FROM blocked
