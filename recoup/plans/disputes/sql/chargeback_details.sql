-- The exposure rows with everything the other results know about their order.
WITH reasons AS (SELECT code, min(label) AS label FROM lookups WHERE kind = 'reason' GROUP BY code)
SELECT
    header.invoicenum, notice.id, notice.status, score.pfraud, score.pfraud_ceiling, header.amount,
    header.avsresult AS avs, coalesce(place.billingshippingmatch, 'No') AS billingshippingmatch,
    review.request_verify AS held, coalesce(trim(verifier.verifiedby, ' '), '') AS verifiedby,
    notice.casenum, CAST(notice.receivedate AS DATE) AS receivedate,
    CAST(if(settledate > DATE '1970-01-01', settledate, NULL) AS DATE) AS settledate,
    CAST(if(chargebackdate > DATE '1971-01-01', chargebackdate, NULL) AS DATE) AS chargebackdate,
    notice.reason, notice.reasoncode, clerk.display_name AS entryby,
    reasons.code || ' - ' || reasons.label AS standardized_reason_code,
    coalesce(shop.report_siteflag, notice.site) AS site,
    coalesce(paid.gateway, 'Others') AS gateway, coalesce(paid.payment, 'Others') AS payment,
    coalesce(place.region, 'INTL') AS region,
    exposure.* EXCLUDE (id, transactionid)
FROM ${chargeback_exposure} AS exposure
JOIN chargebacks AS notice ON notice.id = exposure.id
LEFT JOIN order_headers AS header ON header.transactionid = exposure.transactionid
LEFT JOIN ${fraud_scores} AS score ON score.transactionid = exposure.transactionid
LEFT JOIN ${order_payment_labels} AS paid ON paid.transactionid = exposure.transactionid
LEFT JOIN ${order_address_labels} AS place ON place.transactionid = exposure.transactionid
LEFT JOIN ${order_reviewer} AS verifier ON verifier.transactionid = exposure.transactionid
LEFT JOIN ${display_names} AS clerk ON clerk.address = notice.entryby
LEFT JOIN reasons ON reasons.code = notice.reasoncode
LEFT JOIN lookups AS shop ON shop.kind = 'site' AND shop.code = header.ordertype
LEFT JOIN order_reviews AS review
    ON lower(trim(review.invoice, ' ')) = lower(trim(notice.invoice, ' '))
