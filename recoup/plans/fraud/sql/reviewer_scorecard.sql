-- Verifiers ranked by the share of their passed orders that drew a fraud dispute.
WITH verified AS (
    SELECT
        trim(verifiedby, ' ') AS reviewer, fraud,
        transactionid IN (
            SELECT transactionid FROM order_reviews WHERE cancelcategory = 'Shipped'
        ) AS shipped
    FROM ${orders_with_fraud} AS orders
    JOIN ${order_reviewer} AS names USING (transactionid)
    WHERE reviewer <> ''
),
cards AS (
    SELECT
        reviewer, count(*) AS orders, count(*) FILTER (shipped) AS passed,
        count(*) FILTER (shipped AND fraud) AS missed, missed / nullif(passed, 0) AS miss_rate
    FROM verified
    GROUP BY reviewer
)
SELECT *, if(miss_rate IS NULL, NULL, CAST(rank() OVER (ORDER BY miss_rate) AS INTEGER)) AS place
FROM cards
