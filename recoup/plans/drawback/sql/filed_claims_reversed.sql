-- Filed claims whose parcel came back or whose sale was charged back.
WITH checked AS (
    SELECT DISTINCT
        serialnumber, exportdate, invoice, trackingnumber,
        (
            SELECT max(parcel.returndate) FROM shipments AS parcel
            WHERE parcel.trackingnumber = claim.trackingnumber
                AND trim(parcel.trackingnumber, ' ') <> ''
                AND parcel.returndate > DATE '2000-01-01'
        ) AS returndate,
        EXISTS (
            FROM ${invoiced_notices} AS notice
            WHERE notice.status = 'Charged back' AND notice.sale = lower(trim(claim.invoice, ' '))
        ) AS charged_back
    FROM ${filed_claims} AS claim
)
SELECT * FROM checked WHERE returndate IS NOT NULL OR charged_back
