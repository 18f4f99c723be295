-- Both claim books with each row's export quarter.
SELECT *, CAST(date_trunc('quarter', exportdate) AS DATE) AS quarter FROM claim_history
