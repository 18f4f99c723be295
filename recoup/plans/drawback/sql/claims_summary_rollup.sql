-- Filed claims with subtotals.
SELECT
    CAST(3 - grouping(quarter) - grouping(destination) - grouping(hs_code) AS INTEGER) AS depth,
    quarter, destination, hs_code, count(*) AS claims,
    count(*) FILTER (substituted = 1) AS substituted_claims,
    count(DISTINCT serialnumber) AS serials,
    CAST(coalesce(sum(exportprice), 0) AS DECIMAL(28, 2)) AS export_value
FROM ${claims_by_quarter}
WHERE book = 'filed'
GROUP BY ROLLUP (quarter, destination, hs_code)
