-- Parcels per order; a tracking number is listed where it first appears.
WITH parcels AS (
    SELECT
        *, shipmentid = min(shipmentid) OVER (PARTITION BY transactionid, trackingnumber) AS is_new
    FROM shipments
    WHERE transactionid IS NOT NULL
)
SELECT
    transactionid, max(extrastatus) AS extrastatus,
    string_agg(trackingnumber, ',' ORDER BY shipmentid) FILTER (is_new) AS trackingnumber_list,
    max(returndate) AS returndate, max(refunddate) AS refunddate
FROM parcels
GROUP BY transactionid
