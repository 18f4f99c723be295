-- Two pulls compared by each serial's sorted list of claims.
WITH pulls AS (
    SELECT
        serialnumber, pull_date,
        list_sort(list(struct_pack(
            exportdate, destination, entry_no, hs_code, substituted, exportprice
        ))) AS claims
    FROM ${ledger_claims}
    GROUP BY ALL
)
SELECT
    serialnumber,
    CASE
        WHEN earlier.claims IS NULL THEN 'added'
        WHEN later.claims IS NULL THEN 'removed'
        WHEN earlier.claims IS NOT DISTINCT FROM later.claims THEN 'same'
        ELSE 'changed'
    END AS change_kind,
    coalesce(len(earlier.claims), 0) AS old_claims,
    coalesce(len(later.claims), 0) AS new_claims
FROM (FROM pulls WHERE pull_date = DATE '2024-04-11') AS earlier
FULL JOIN (FROM pulls WHERE pull_date = DATE '2024-05-01') AS later USING (serialnumber)
