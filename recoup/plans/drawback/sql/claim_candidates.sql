-- The claims of the last quarter of 2023, as pulled on 1 May 2024.
SELECT DATE '2024-05-01' AS pull_date, *
FROM ${matched_exports}
WHERE date_trunc('quarter', exportdate) = DATE '2023-10-01'
