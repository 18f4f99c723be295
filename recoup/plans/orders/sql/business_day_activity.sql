-- Distinct log entries per feed and day in Los Angeles.
SELECT
    CAST(logged_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS DATE) AS business_day,
    feed, count(DISTINCT log_id) AS entries, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM order_log
GROUP BY ALL
