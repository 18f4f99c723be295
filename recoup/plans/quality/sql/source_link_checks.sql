-- Each left key with its number of partners, classed per link.
WITH left_keys (link, key) AS (
    SELECT 'unit_shipment', CAST(shipmentid AS VARCHAR) FROM shipped_units
    UNION ALL SELECT 'shipment_order', CAST(transactionid AS VARCHAR) FROM shipments
    UNION ALL SELECT 'unit_product', productcode FROM shipped_units
    UNION ALL SELECT 'unit_country', shippingcountry FROM shipped_units
    UNION ALL SELECT 'unit_stock', replace(serialnumber, 's', '') FROM shipped_units
    UNION ALL SELECT 'chargeback_order', lower(trim(invoice, ' ')) FROM chargebacks
    UNION ALL SELECT 'chargeback_review', lower(trim(invoice, ' ')) FROM chargebacks
),
right_keys (link, key) AS (
    SELECT 'unit_shipment', CAST(shipmentid AS VARCHAR) FROM shipments
    UNION ALL SELECT 'shipment_order', CAST(transactionid AS VARCHAR) FROM order_headers
    UNION ALL SELECT 'unit_product', upper(trim(code, ' ')) FROM products
    UNION ALL SELECT 'unit_country', code FROM lookups WHERE kind = 'country'
    UNION ALL SELECT 'unit_stock', left(serialnumber, 30) FROM inventory_items
    UNION ALL SELECT 'chargeback_order', lower(trim(invoicenum, ' ')) FROM order_headers
    UNION ALL SELECT 'chargeback_review', lower(trim(invoice, ' ')) FROM order_reviews
),
classed AS (
    SELECT link, if(key <> '', coalesce(partners, 0), -1) AS partners
    FROM left_keys
    LEFT JOIN (SELECT link, key, count(*) AS partners FROM right_keys GROUP BY ALL)
        USING (link, key)
)
SELECT
    link, count(partners) AS total_rows, count(*) FILTER (partners = -1) AS no_key,
    count(*) FILTER (partners = 0) AS unmatched, count(*) FILTER (partners = 1) AS matched_once,
    count(*) FILTER (partners > 1) AS matched_many
FROM unnest([
    'unit_shipment', 'shipment_order', 'unit_product', 'unit_country', 'unit_stock',
    'chargeback_order', 'chargeback_review'
]) AS links (link)
LEFT JOIN classed USING (link)
GROUP BY link
