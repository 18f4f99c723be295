-- Received units with their purchase lines and the received factory orders of their market.
WITH factory_orders AS (
    SELECT id, unnest(factory_pos, recursive := true) FROM po_lines
),
received_orders AS (
    SELECT *, coalesce(ends_with(upper(trim(masterfponum, ' ')), '-MX'), false) AS mexican
    FROM factory_orders
    WHERE fpostatus = 'Received'
)
SELECT DISTINCT
    left(item.serialnumber, 30) AS serialnumber, item.cost, item.ponum, factory.fponum,
    factory.masterfponum, item.receivedate,
    upper(CASE
        WHEN replace(factory.stylecode, ' ', '') <> '' THEN replace(factory.stylecode, ' ', '')
        WHEN replace(line.stylecode, ' ', '') <> '' THEN replace(line.stylecode, ' ', '')
        ELSE replace(trim(line.stylenum, ' '), ' ', '-') || trim(line.color, ' ')
    END) AS stylecode
FROM inventory_items AS item
LEFT JOIN po_lines AS line
    ON upper(trim(line.ponum, ' ')) = upper(trim(item.ponum, ' '))
    AND upper(trim(line.productcode, ' ')) = upper(trim(item.product, ' '))
LEFT JOIN received_orders AS factory
    ON factory.id = line.id AND factory.mexican = (item.ismexicoserial IS NOT DISTINCT FROM 1)
WHERE item.qtyreceived = 1 AND item.receivedate >= DATE '2014-05-01'
