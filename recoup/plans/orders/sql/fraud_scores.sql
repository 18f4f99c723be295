-- Each order's highest score and its bucket.
WITH highest AS (
    SELECT objectid AS transactionid, max(pfraud) FILTER (NOT isnan(pfraud)) AS pfraud
    FROM order_log
    WHERE feed IN ('score_old', 'score_new') AND objectid IS NOT NULL
    GROUP BY objectid
)
SELECT *, ceil(pfraud * 20) / 20 AS pfraud_ceiling FROM highest
