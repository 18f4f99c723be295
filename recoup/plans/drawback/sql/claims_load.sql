-- The ledger after the pull of 1 May 2024 has replaced its earlier attempt.
WITH other_pulls AS (SELECT * FROM ${ledger_claims} WHERE pull_date <> DATE '2024-05-01')
SELECT * FROM other_pulls
UNION ALL
SELECT * FROM ${claim_candidates} AS candidate
ANTI JOIN (FROM other_pulls WHERE exportdate < DATE '2023-10-01') AS earlier USING (serialnumber)
WHERE destination NOT IN ('CA', 'CL', 'MX')
