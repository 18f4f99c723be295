-- Each distinct filed claim with the best parcel, receipt and import line that precede it.
WITH claims AS (
    SELECT DISTINCT
        serialnumber, exportdate, stylecode, entry_no,
        nullif(replace(serialnumber, 's', ''), '') AS serial
    FROM ${filed_claims}
),
parcels AS (
    SELECT
        replace(serialnumber, 's', '') AS serial, CAST(rdate AS DATE) + 1 AS exportdate,
        shipmentid, trackingnumber, deliverydate
    FROM shipped_units JOIN shipments USING (shipmentid)
    QUALIFY row_number() OVER (PARTITION BY serial, exportdate ORDER BY shipmentid DESC) = 1
),
receipts AS (
    SELECT serial, exportdate, receivedate, masterfponum, ponum
    FROM (SELECT DISTINCT serial, exportdate FROM claims)
    JOIN ${serial_origin} AS origin
        ON replace(origin.serialnumber, 's', '') = serial AND receivedate < exportdate
    QUALIFY row_number() OVER (
        PARTITION BY serial, exportdate ORDER BY receivedate DESC, masterfponum, ponum
    ) = 1
),
trail AS (
    SELECT
        * EXCLUDE (serial),
        (
            SELECT min(import_date) FROM import_lines AS line
            WHERE nullif(line.entry_no, '') = claims.entry_no AND import_date <= claims.exportdate
                AND nullif(replace(line.stylecode, ' ', ''), '')
                    = replace(claims.stylecode, ' ', '')
        ) AS import_date
    FROM claims
    LEFT JOIN parcels USING (serial, exportdate)
    LEFT JOIN receipts USING (serial, exportdate)
)
SELECT
    *,
    CASE
        WHEN shipmentid IS NULL THEN 'shipment'
        WHEN receivedate IS NULL THEN 'receipt'
        WHEN masterfponum IS NULL THEN 'factory_order'
        WHEN import_date IS NULL THEN 'import_line'
    END AS missing
FROM trail
