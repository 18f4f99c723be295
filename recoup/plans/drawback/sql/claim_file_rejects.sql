-- The pull's claims that stay out of the general file.
SELECT
    serialnumber, invoice, exportdate, destination, entry_no, hs_code, exportprice,
    trackingnumber, reject_reason
FROM ${screened_general_claims}
WHERE reject_reason IS NOT NULL
