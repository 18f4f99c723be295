-- The true counts of all products, of which the frequent ones are estimated.
WITH counted AS (
    SELECT
        CAST(date_trunc('quarter', rdate) AS DATE) AS quarter,
        upper(trim(productcode, ' ')) AS productcode, count(*) AS units
    FROM shipped_units
    WHERE rdate >= DATE '2000-01-01' AND trim(productcode, ' ') <> ''
    GROUP BY ALL
)
SELECT *, CAST(sum(units) OVER (PARTITION BY quarter) AS BIGINT) AS total_units FROM counted
