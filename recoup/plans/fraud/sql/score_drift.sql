-- Each month's smoothed bucket shares against those of the twelve months before it.
WITH scores AS (
    SELECT DISTINCT
        log_id, CAST(date_trunc('month', logged_at) AS DATE) AS month,
        greatest(ceil(pfraud * 20), 1) AS bucket
    FROM order_log
    WHERE feed IN ('score_old', 'score_new') AND pfraud BETWEEN 0 AND 1 AND logged_at IS NOT NULL
),
grid AS (
    SELECT
        months.month, buckets.bucket,
        count(*) FILTER (scores.month = months.month) AS this_month,
        count(*) FILTER (scores.month < months.month) AS baseline
    FROM (SELECT DISTINCT month FROM scores) AS months
    JOIN range(1, 21) AS buckets (bucket) ON true
    LEFT JOIN scores
        ON scores.bucket = buckets.bucket
        AND scores.month BETWEEN months.month - INTERVAL 12 MONTH AND months.month
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (this_month + 0.5) / (sum(this_month) OVER (PARTITION BY month) + 10) AS found,
        (baseline + 0.5) / (sum(baseline) OVER (PARTITION BY month) + 10) AS usual
    FROM grid
)
SELECT
    month, CAST(sum(this_month) AS BIGINT) AS scores,
    CAST(sum(baseline) AS BIGINT) AS baseline_scores,
    if(baseline_scores > 0, sum((found - usual) * ln(found / usual)), NULL) AS stability_index,
    CASE
        WHEN stability_index >= 0.25 THEN 'shifted'
        WHEN stability_index >= 0.1 THEN 'drifting'
        WHEN stability_index < 0.1 THEN 'stable'
    END AS verdict
FROM shares
GROUP BY month
