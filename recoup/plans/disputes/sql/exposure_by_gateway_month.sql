-- Totals of the detail table, a chargeback counting once per group.
WITH counted AS (
    SELECT DISTINCT
        CAST(date_trunc('month', receivedate) AS DATE) AS received_month, gateway, region, id,
        cbcovered, cb_received, amount_dropped, amount_chargedback, cb_at_risk
    FROM ${chargeback_details}
)
SELECT
    received_month, gateway, region, count(DISTINCT id) AS cases,
    count(DISTINCT id) FILTER (cbcovered = 'Yes') AS covered_cases,
    coalesce(sum(cb_received), 0) AS received, coalesce(sum(amount_dropped), 0) AS dropped,
    coalesce(sum(amount_chargedback), 0) AS chargedback, coalesce(sum(cb_at_risk), 0) AS at_risk
FROM counted
GROUP BY ALL
