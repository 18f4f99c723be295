-- The direct and substituted claims of all eligible exports, not yet assigned to a pull.
WITH exports AS ${eligible_exports},
direct AS (
    SELECT exports.*, hs_code, hs_code2, unit_1, entry_no, description, 0 AS substituted
    FROM exports
    JOIN ${tariff_lines} AS line
        ON line.rn = 1 AND line.stylecode = exports.stylecode AND line.po_numbers = masterfponum
),
by_style AS (
    SELECT exports.*, hs_code, hs_code2, unit_1, entry_no, description, 1 AS substituted
    FROM exports
    ANTI JOIN direct USING (serialnumber)
    JOIN ${substitution_map} AS line USING (stylecode)
),
claims AS (
    SELECT
        sitename AS exporter, exportdate, 'Air' AS carrier, trackingnumber,
        customercountrycode AS destination, productcode, invoice, serialnumber, '' AS tracking2,
        1 AS qty, 'PCS' AS unitofmeasure, hs_code, hs_code2, productname AS description,
        exportprice, unit_1, entry_no, substituted, stylecode,
        pairs.description AS importdescription, deliverydate
    FROM (FROM direct UNION ALL FROM by_style) AS pairs
)
SELECT * FROM claims WHERE substituted = 0
UNION ALL
SELECT DISTINCT * FROM claims WHERE substituted = 1
