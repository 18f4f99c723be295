-- Serials in both books or in one, by inclusion and exclusion.
WITH sizes AS (
    SELECT
        quarter, destination,
        count(DISTINCT serialnumber) AS in_either,
        count(DISTINCT serialnumber) FILTER (book = 'ledger') AS in_ledger,
        count(DISTINCT serialnumber) FILTER (book = 'filed') AS in_file,
        sum(exportprice) FILTER (book = 'ledger') AS ledger_sum,
        sum(exportprice) FILTER (book = 'filed') AS filed_sum
    FROM ${claims_by_quarter}
    WHERE book IN ('ledger', 'filed')
    GROUP BY ALL
)
SELECT
    quarter, destination, in_ledger + in_file - in_either AS in_both,
    in_either - in_file AS ledger_only, in_either - in_ledger AS filed_only,
    CAST(coalesce(ledger_sum, 0) AS DECIMAL(28, 2)) AS ledger_value,
    CAST(coalesce(filed_sum, 0) AS DECIMAL(28, 2)) AS filed_value
FROM sizes
