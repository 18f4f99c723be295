-- SQL's own NOT IN against three lists.
SELECT 'all' AS list_name, transactionid, invoicenum FROM order_headers
WHERE invoicenum NOT IN (SELECT invoice FROM chargebacks)
UNION ALL
SELECT 'filled', transactionid, invoicenum FROM order_headers
WHERE invoicenum NOT IN (SELECT invoice FROM chargebacks WHERE invoice IS NOT NULL)
UNION ALL
SELECT 'future', transactionid, invoicenum FROM order_headers
WHERE invoicenum NOT IN (SELECT invoice FROM chargebacks WHERE receivedate >= DATE '2030-01-01')
