-- Serials on more than one filed row.
SELECT
    serialnumber, count(*) AS filings, count(DISTINCT quarter) AS quarter_count,
    min(exportdate) AS first_exportdate, max(exportdate) AS last_exportdate,
    list_sort(list_distinct(list(entry_no))) AS entries
FROM ${claims_by_quarter}
WHERE book = 'filed'
GROUP BY serialnumber
HAVING filings > 1
