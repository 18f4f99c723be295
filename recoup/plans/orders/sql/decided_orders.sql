-- Orders since 2019 that are no longer pending, with their region, segment and kind of decision.
SELECT
    *,
    if(country = 'US', 'US', 'INTL') AS region,
    if(site = 'R', 'r', 'f') || if(country = 'US', '_dom', '_intl') AS segment,
    cancelcategory = 'Shipped' AS is_shipped,
    cancelcategory IN (
        'Cancelled Fraud', 'Cancelled Auto after Held', 'Cancelled by Customers after Held'
    ) AS is_suspected
FROM order_reviews
WHERE orderdate >= DATE '2019-01-01' AND cancelcategory <> 'Pending'
