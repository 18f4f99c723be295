-- A filed quarter with its lines numbered.
SELECT
    row_number() OVER (
        ORDER BY exportdate, invoice, serialnumber, pull_date, exporter, carrier, trackingnumber,
            destination, productcode, tracking2, qty, unitofmeasure, hs_code, hs_code2,
            description, exportprice, unit_1, entry_no, substituted, stylecode, importdescription,
            deliverydate
    ) AS line_no,
    *
FROM ${filed_claims}
WHERE date_trunc('quarter', exportdate) = DATE '2023-10-01'
