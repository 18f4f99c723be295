-- Every order with its score, its folded streets and whether it drew a fraud dispute.
SELECT
    *,
    nullif(lower(trim(shippingstreet, ' ')), '') AS ship_to,
    nullif(lower(trim(ccstreet, ' ')), '') AS paid_from,
    EXISTS (
        FROM ${invoiced_notices} AS notice
        WHERE notice.sale = lower(trim(invoicenum, ' '))
            AND regexp_matches(notice.reasoncode, '(?s)^[Rr].[Ff]')
    ) AS fraud
FROM order_headers
LEFT JOIN ${fraud_scores} AS score USING (transactionid)
