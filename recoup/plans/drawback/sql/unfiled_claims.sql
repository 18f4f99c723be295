-- Serials exported from 2021 to 2023 that have a claim but are nowhere in the claim file.
WITH claims AS (
    SELECT *, CAST(imported + INTERVAL 5 YEAR AS DATE) AS entry_deadline
    FROM ${matched_exports} AS claim
    LEFT JOIN (SELECT entry_no, min(import_date) AS imported FROM import_lines GROUP BY ALL)
        USING (entry_no)
    WHERE serialnumber NOT IN (SELECT serialnumber FROM ${filed_claims})
),
serials AS (
    SELECT
        serialnumber, exportdate, destination, trackingnumber, exportprice,
        count(*) AS claims, min(entry_deadline) AS deadline,
        min(entry_no) AS entry_no, min(imported) AS imported
    FROM claims
    GROUP BY ALL
)
SELECT
    * EXCLUDE (entry_no, imported),
    CASE
        WHEN deadline < DATE '2024-05-01' THEN 'expired'
        WHEN claims > 1 THEN 'repeated_serial'
        WHEN destination IS NULL THEN 'no_destination'
        WHEN coalesce(exportprice, 0) <= 0 THEN 'no_price'
        WHEN coalesce(trackingnumber, '') = '' THEN 'no_tracking'
        WHEN entry_no IS NULL THEN 'unknown_entry'
        WHEN imported IS NULL THEN 'undated_entry'
        WHEN exportdate < imported THEN 'export_before_import'
        WHEN exportdate > deadline THEN 'over_five_years'
    END AS obstacle,
    serialnumber IN (SELECT serialnumber FROM ${ledger_claims}) AS loaded
FROM serials
