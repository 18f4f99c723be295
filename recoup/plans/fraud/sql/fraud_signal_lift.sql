-- Five rows per order, one for each signal.
WITH orders AS ${orders_with_fraud},
signals AS (
    SELECT
        fraud,
        unnest(['address_changed', 'billingshippingmatch', 'region', 'payment', 'avs']) AS signal,
        unnest([
            if(moved.transactionid IS NULL, 'No', 'Yes'), billingshippingmatch, region, payment,
            avsresult
        ]) AS signal_value
    FROM orders
    JOIN ${order_address_labels} AS place USING (transactionid)
    JOIN ${order_payment_labels} AS paid USING (transactionid)
    LEFT JOIN ${address_changed_orders} AS moved ON moved.transactionid = orders.transactionid
),
counted AS (
    SELECT signal, signal_value, count(*) AS orders, count(*) FILTER (fraud) AS fraud_orders
    FROM signals
    GROUP BY ALL
)
SELECT
    *, fraud_orders / orders AS fraud_rate,
    fraud_rate / (SELECT nullif(count(*) FILTER (fraud) / count(*), 0) FROM orders) AS lift
FROM counted
