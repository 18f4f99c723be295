-- The claim file after the quarter has been replaced by the pull's clean claims.
SELECT * FROM ${filed_claims} WHERE date_trunc('quarter', exportdate) <> DATE '2023-10-01'
UNION ALL
SELECT * EXCLUDE (reject_reason) FROM ${screened_general_claims} WHERE reject_reason IS NULL
