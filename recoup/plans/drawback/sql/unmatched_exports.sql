-- The styles of the quarter's eligible serials that got no claim.
WITH unclaimed AS (
    SELECT DISTINCT stylecode, serialnumber, exportprice
    FROM ${eligible_exports} AS exports
    ANTI JOIN ${claim_candidates} AS claims USING (serialnumber)
    WHERE date_trunc('quarter', exportdate) = DATE '2023-10-01'
),
styles AS (
    SELECT
        stylecode, count(*) AS serials,
        CAST(coalesce(sum(exportprice), 0) AS DECIMAL(28, 2)) AS export_value
    FROM unclaimed
    GROUP BY stylecode
)
SELECT
    stylecode,
    CASE
        WHEN stylecode IS NULL THEN 'no_style'
        WHEN stylecode IN (SELECT stylecode FROM ${tariff_lines}) THEN 'no_dutiable_entry'
        WHEN stylecode IN (SELECT replace(stylecode, ' ', '') FROM import_lines)
            THEN 'tariff_not_allowed'
        ELSE 'not_imported'
    END AS cause,
    serials,
    export_value
FROM styles
