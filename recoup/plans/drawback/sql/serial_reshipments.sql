-- Each serial's distinct trips in order.
SELECT
    's' || serial AS serialnumber,
    CAST(row_number() OVER in_order AS INTEGER) AS trip_no,
    count(*) OVER (PARTITION BY serial) AS trips,
    rdate, shipmentid, shippingcountry,
    lag(shippingcountry) OVER in_order AS previous_country,
    CAST(CAST(rdate AS DATE) - CAST(lag(rdate) OVER in_order AS DATE) AS INTEGER) AS gap_days
FROM (SELECT DISTINCT serial, rdate, shipmentid, shippingcountry FROM ${dispatched_units})
WINDOW in_order AS (PARTITION BY serial ORDER BY rdate, shipmentid, shippingcountry)
