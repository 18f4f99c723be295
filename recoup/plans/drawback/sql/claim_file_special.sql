-- The claim file after the quarter's unfiled special destinations have been added.
WITH filed AS ${filed_claims},
offered_once AS (
    SELECT * FROM ${ledger_claims}
    WHERE date_trunc('quarter', exportdate) = DATE '2023-10-01'
        AND destination IN ('CA', 'CL', 'MX', 'PR')
    QUALIFY count(*) OVER (PARTITION BY serialnumber) = 1
)
SELECT * FROM filed
UNION ALL
SELECT * FROM offered_once ANTI JOIN filed USING (serialnumber)
WHERE exportprice > 0 AND length(trackingnumber) > 0
