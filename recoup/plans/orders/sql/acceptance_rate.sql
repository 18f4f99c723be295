-- Decided orders by month, segment, outcome and score band.
SELECT
    orderyr, ordermon, site, payment, gateway, region, extrastatus, shipped, returned, refunded,
    customershipped, recalled, fraudshipped, canceledbeforeshipment, pfraudrange,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS amount,
    count(invoice) AS orders,
    CAST(sum(shipped_value) AS DECIMAL(28, 2)) AS shippedamount,
    count(invoice) FILTER (is_shipped) AS shippedorders,
    CAST(sum(suspected_value) AS DECIMAL(28, 2)) AS cancelfraudamount,
    count(invoice) FILTER (is_suspected) AS cancelfraudorders,
    CAST(sum(COLUMNS('.*_amt')) AS DECIMAL(28, 2)),
    max(COLUMNS('.*_target'))
FROM ${order_contributions}
GROUP BY ALL
