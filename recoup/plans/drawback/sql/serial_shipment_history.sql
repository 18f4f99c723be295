-- Every trip with all its lookup matches, then one row per serial.
WITH trips AS (
    SELECT
        's' || unit.serial AS serialnumber, unit.invoicenum AS invoice, unit.transactionid,
        unit.shipmentid, parcel.trackingnumber, unit.sstatus, site.sitename,
        unit.shippingcountry AS customercountry, country.countrycode AS customercountrycode,
        country.us, CAST(unit.rdate AS DATE) AS dispatchdate,
        CAST(unit.rdate AS DATE) + 1 AS exportdate, parcel.deliverydate, unit.productcode,
        product.name AS productname, product.isportfolio, unit.ssales, parcel.cost,
        header.shippingoption, unit.rdate
    FROM ${dispatched_units} AS unit
    JOIN shipments AS parcel ON parcel.shipmentid = unit.shipmentid
    JOIN order_headers AS header ON header.transactionid = parcel.transactionid
    LEFT JOIN lookups AS site ON site.kind = 'site' AND site.code = unit.ordertype
    LEFT JOIN lookups AS country ON country.kind = 'country' AND country.code = unit.shippingcountry
    LEFT JOIN products AS product ON upper(trim(product.code, ' ')) = unit.productcode
),
latest AS (
    SELECT * EXCLUDE (rdate) FROM trips
    QUALIFY row_number() OVER (
        PARTITION BY serialnumber
        ORDER BY rdate DESC, shipmentid DESC, invoice DESC, transactionid DESC, trackingnumber DESC,
            sstatus DESC, sitename DESC, customercountry DESC, customercountrycode DESC, us DESC,
            deliverydate DESC, productcode DESC, productname DESC, isportfolio DESC, ssales DESC,
            cost DESC, shippingoption DESC
    ) = 1
),
beginnings AS (
    SELECT
        serialnumber,
        first(us ORDER BY rdate, shipmentid, us) AS firstshipmentcountry_us,
        min(rdate) FILTER (us IS DISTINCT FROM 1) AS firstintlshipmentdate
    FROM trips
    GROUP BY serialnumber
)
SELECT * FROM latest JOIN beginnings USING (serialnumber)
