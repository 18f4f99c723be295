-- The greatest display name on each order's parcels.
SELECT transactionid, max(display_name) AS verifiedby
FROM shipments
LEFT JOIN ${display_names} AS names ON names.address = shipments.verifiedby
WHERE transactionid IS NOT NULL AND orderdate >= DATE '2000-01-01'
GROUP BY transactionid
