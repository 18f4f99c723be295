-- Home or abroad, and whether the two streets are the same.
SELECT
    transactionid,
    if(
        lower(shippingcountry) IN ('us', 'united states', 'usa', 'u.s.a.', 'u.s.a', 'u.s.'),
        'US', 'INTL'
    ) AS region,
    if(
        lower(trim(shippingstreet, ' ')) = lower(trim(ccstreet, ' ')), 'Yes', 'No'
    ) AS billingshippingmatch
FROM order_headers
