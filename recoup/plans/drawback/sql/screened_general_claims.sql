-- The pull's claims for general destinations, each with the reason to reject it, if any.
SELECT
    *,
    CASE
        WHEN count(*) OVER (PARTITION BY serialnumber) > 1 THEN 'repeated_serial'
        WHEN serialnumber IN (
            SELECT serialnumber FROM ${filed_claims} WHERE exportdate < DATE '2023-10-01'
        ) THEN 'already_filed'
        WHEN coalesce(exportprice, 0) <= 0 THEN 'no_price'
        WHEN coalesce(trackingnumber, '') = '' THEN 'no_tracking'
    END AS reject_reason
FROM ${ledger_claims}
WHERE pull_date = DATE '2024-05-01'
    AND date_trunc('quarter', exportdate) = DATE '2023-10-01'
    AND destination NOT IN ('CA', 'CL', 'MX')
