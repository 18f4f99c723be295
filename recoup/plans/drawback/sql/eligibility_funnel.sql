-- Every serial under the first eligibility test that it fails.
SELECT
    CAST(date_trunc('quarter', exportdate) AS DATE) AS quarter,
    CASE
        WHEN us IS DISTINCT FROM 0 THEN 'not_abroad'
        WHEN sstatus IS DISTINCT FROM 'shipped' THEN 'not_shipped'
        WHEN isportfolio IS DISTINCT FROM 1 THEN 'not_own_brand'
        WHEN year(exportdate) NOT BETWEEN 2021 AND 2023 THEN 'outside_window'
        WHEN eligible.serialnumber IS NULL THEN 'age_not_proven'
        ELSE 'eligible'
    END AS stage,
    count(*) AS serials,
    CAST(coalesce(sum(ssales), 0) AS DECIMAL(28, 2)) AS sales_value
FROM ${serial_shipment_history} AS history
LEFT JOIN (SELECT DISTINCT serialnumber FROM ${eligible_exports}) AS eligible
    ON eligible.serialnumber = history.serialnumber
GROUP BY ALL
