-- Current chargebacks with their orders, their cover and what is still at risk.
WITH cases AS (
    SELECT
        notice.*, header.transactionid,
        EXISTS (
            FROM order_log AS entry
            WHERE entry.feed = 'action' AND entry.action_name = 'Riskified Approved'
                AND lower(trim(entry.invoice, ' ')) = lower(trim(header.invoicenum, ' '))
        ) AS guaranteed
    FROM ${latest_chargebacks} AS notice
    LEFT JOIN order_headers AS header
        ON lower(trim(header.invoicenum, ' ')) = lower(trim(notice.invoice, ' '))
),
judged AS (
    SELECT *, guaranteed AND regexp_matches(reasoncode, '(?s)^[Rr].[Ff]') AS insured FROM cases
)
SELECT
    id, transactionid, amount AS cb_received,
    if(status = 'Dropped', amount, NULL) AS amount_dropped,
    if(status = 'Charged back', amount, NULL) AS amount_chargedback,
    if(guaranteed, 'Yes', 'No') AS approved,
    if(insured OR cbcovered = 'Yes', 'Yes', 'No') AS cbcovered,
    CASE
        WHEN insured THEN 0
        WHEN amount IS NULL THEN NULL
        WHEN status IN ('Dropped', 'Charged back') THEN 0
        ELSE amount
    END AS cb_at_risk
FROM judged
