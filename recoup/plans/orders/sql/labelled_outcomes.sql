-- Decided orders with their outcome labels.
WITH facts AS (
    SELECT
        review.*, lower(parcels.extrastatus) AS note, trackingnumber_list,
        returndate > DATE '2000-01-01' AS came_back, refunddate > DATE '2000-01-01' AS paid_back,
        is_shipped AND length(trackingnumber_list) > 0 AS tracked,
        edited.transactionid IS NOT NULL AS moved
    FROM ${decided_orders} AS review
    LEFT JOIN ${shipment_rollup} AS parcels ON parcels.transactionid = review.transactionid
    LEFT JOIN ${address_changed_orders} AS edited ON edited.transactionid = review.transactionid
)
SELECT
    *,
    CASE
        WHEN starts_with(note, 'fraud') THEN 'Fraud'
        WHEN starts_with(note, 'ato fraud') THEN 'ATO Fraud'
        ELSE 'Others'
    END AS extrastatus,
    if(is_shipped, 'Shipped', 'Not Shipped') AS shipped,
    if(came_back, 'Returned', 'Not Returned') AS returned,
    if(paid_back, 'Refunded', 'Not Refunded') AS refunded,
    if(is_shipped AND (came_back OR paid_back), 'Recalled', 'Not Recalled') AS recalled,
    if(tracked AND NOT moved, 'Customer Shipped', 'Not Customer Shipped') AS customershipped,
    if(tracked AND moved, 'Fraud Shipped', 'Not Fraud Shipped') AS fraudshipped,
    if(trackingnumber_list = '', 1, 0) AS canceledbeforeshipment
FROM facts
