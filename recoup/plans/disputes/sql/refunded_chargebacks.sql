-- Disputes that are not dropped, with the first refund on their order.
WITH refunded AS (
    SELECT
        id, invoice, casenum, status, reasoncode, receivedate, currency, source_amount, amount_usd,
        transactionid, min(refunddate) AS refunddate
    FROM ${priced_chargebacks} AS notice
    JOIN ${chargeback_exposure} AS exposure USING (id)
    JOIN shipments USING (transactionid)
    WHERE status IS DISTINCT FROM 'Dropped' AND refunddate > DATE '2000-01-01'
    GROUP BY ALL
)
SELECT
    *,
    CAST(CAST(receivedate AS DATE) - CAST(refunddate AS DATE) AS INTEGER) AS days_after_refund,
    if(status = 'Charged back', 'paid_twice', 'contestable') AS finding
FROM refunded
