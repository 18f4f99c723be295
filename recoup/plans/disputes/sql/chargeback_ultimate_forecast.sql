-- The volume-weighted chain ladder over the vintage curve.
WITH curve AS ${chargeback_vintage_curve},
factors AS (
    SELECT now.age, if(sum(now.disputes) = 0, 1, sum(later.disputes) / sum(now.disputes)) AS factor
    FROM curve AS now
    JOIN curve AS later ON later.order_month = now.order_month AND later.age = now.age + 1
    GROUP BY now.age
),
diagonal AS (FROM curve QUALIFY age = max(age) OVER (PARTITION BY order_month)),
forecast AS (
    SELECT
        order_month, age, orders, disputes,
        disputes * (
            SELECT coalesce(product(factor), 1) FROM factors WHERE factors.age >= diagonal.age
        ) AS ultimate
    FROM diagonal
)
SELECT *, ultimate / orders AS ultimate_rate FROM forecast
