-- Load, general filing and special filing, each over the books as the step before left them.
WITH loaded AS (SELECT 'ledger' AS book, * FROM ${claims_load}),
filed_before AS (FROM claim_history WHERE book = 'filed'),
after_general AS (
    WITH claim_history AS (FROM loaded UNION ALL FROM filed_before)
    SELECT 'filed' AS book, * FROM ${claim_file_general}
),
after_special AS (
    WITH claim_history AS (FROM loaded UNION ALL FROM after_general)
    SELECT * FROM ${claim_file_special}
)
SELECT row_number() OVER (ORDER BY exportdate, invoice, serialnumber) AS line_no, *
FROM after_special
WHERE date_trunc('quarter', exportdate) = DATE '2023-10-01'
