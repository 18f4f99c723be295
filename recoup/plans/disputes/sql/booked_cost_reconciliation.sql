-- Booked costs and lost disputes per month and site, whichever of the two there are.
WITH booked AS (
    SELECT
        try_cast(printf('%04d-%02d-01', yr, mo) AS DATE) AS month, code AS site,
        sum(cb_count) AS cases, sum(cb_cost) AS cost
    FROM lookups
    WHERE kind = 'cost'
    GROUP BY ALL
),
losses AS (
    SELECT
        CAST(
            date_trunc('month', if(chargebackdate > DATE '1971-01-01', chargebackdate, receivedate))
            AS DATE
        ) AS month,
        site, currency, source_amount, amount_usd
    FROM ${priced_chargebacks}
    WHERE status = 'Charged back'
),
lost AS (SELECT month, site, count(*) AS cases, sum(amount_usd) AS amount FROM losses GROUP BY ALL),
rateless AS (
    SELECT month, site, coalesce(currency, '?') || ' ' || sum(source_amount) AS written
    FROM losses
    WHERE amount_usd IS NULL AND source_amount IS NOT NULL
    GROUP BY month, site, currency
),
paired AS (
    SELECT
        coalesce(booked.month, lost.month) AS month, coalesce(booked.site, lost.site) AS site,
        CAST(coalesce(booked.cases, 0) AS BIGINT) AS booked_cases,
        CAST(coalesce(booked.cost, 0) AS DECIMAL(28, 2)) AS booked_cost,
        coalesce(lost.cases, 0) AS lost_cases, coalesce(lost.amount, 0) AS lost_amount
    FROM booked
    FULL JOIN lost ON lost.month = booked.month AND lost.site IS NOT DISTINCT FROM booked.site
)
SELECT
    *,
    ARRAY(
        SELECT written FROM rateless
        WHERE rateless.month = paired.month AND rateless.site IS NOT DISTINCT FROM paired.site
        ORDER BY written
    ) AS unpriced,
    booked_cost - lost_amount AS gap
FROM paired
WHERE month BETWEEN DATE '2017-07-01' AND DATE '2024-05-01'
