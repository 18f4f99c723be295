-- Filed claims with a finding against their import entry.
WITH entries AS (
    SELECT entry_no, min(import_date) AS import_date FROM import_lines GROUP BY entry_no
)
SELECT DISTINCT
    serialnumber, exportdate, claim.entry_no, import_date,
    CASE
        WHEN entries.entry_no IS NULL THEN 'unknown_entry'
        WHEN import_date IS NULL THEN 'undated_entry'
        WHEN exportdate < import_date THEN 'export_before_import'
        WHEN exportdate > import_date + INTERVAL 5 YEAR THEN 'over_five_years'
    END AS finding
FROM ${filed_claims} AS claim
LEFT JOIN entries ON entries.entry_no = claim.entry_no
WHERE finding IS NOT NULL
