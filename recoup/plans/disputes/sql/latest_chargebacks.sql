-- Each invoice's highest notice, if in range, divided by the rate of its exact moment.
WITH highest AS (
    SELECT * FROM chargebacks
    WHERE length(invoice) > 0
    QUALIFY id = first(id) OVER (
        PARTITION BY invoice ORDER BY receivedate DESC NULLS FIRST, id DESC
    )
),
rates AS (
    SELECT
        code, CAST(updatedate AS TIMESTAMP) AS midnight,
        nullif(first(rate ORDER BY feedname DESC NULLS FIRST, rate DESC), 0) AS rate
    FROM lookups
    WHERE kind = 'fx'
    GROUP BY ALL
)
SELECT
    id, invoice, status, CAST(amount AS DOUBLE) / coalesce(CAST(rate AS DOUBLE), 1) AS amount,
    currency, rate IS NOT NULL AS converted,
    highest.* EXCLUDE (id, invoice, status, amount, currency)
FROM highest
LEFT JOIN rates ON code = currency AND midnight = receivedate
WHERE receivedate BETWEEN DATE '2017-01-01' AND DATE '2024-05-01'
