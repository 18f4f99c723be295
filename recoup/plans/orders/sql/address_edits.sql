-- Log entries that change a part of the shipping address.
SELECT * FROM order_log
WHERE feed = 'field' AND fieldname IN (
    'shipping.street', 'shipping.name', 'shipping.street2', 'shipping.city', 'shipping.state',
    'shipping.zipCode'
)
