-- The ledger's special destinations per quarter.
SELECT
    quarter, count(*) AS claims, count(DISTINCT serialnumber) AS serials,
    count(DISTINCT pull_date) AS pulls
FROM ${claims_by_quarter}
WHERE book = 'ledger' AND destination IN ('CA', 'CL', 'MX', 'PR')
GROUP BY quarter
ORDER BY quarter
