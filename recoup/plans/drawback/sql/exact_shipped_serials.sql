-- The true counts that the serial sketches estimate.
SELECT
    CAST(2 - grouping(quarter) - grouping(shippingcountry) AS INTEGER) AS depth,
    quarter, shippingcountry, count(*) AS units, count(DISTINCT serial) AS serials
FROM (SELECT *, CAST(date_trunc('quarter', rdate) AS DATE) AS quarter FROM ${dispatched_units})
GROUP BY ROLLUP (quarter, shippingcountry)
