-- Candidate claims per serial and tariff code.
SELECT serialnumber, hs_code, pull_date, count(*) AS claims
FROM ${claim_candidates}
GROUP BY ALL
ORDER BY claims DESC
