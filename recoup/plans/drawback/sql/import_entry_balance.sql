-- Filed claims per entry and style, against the pieces on that entry's packing lists.
WITH listed AS (
    SELECT entry_no, stylecode, count(*) AS lines
    FROM (SELECT DISTINCT * REPLACE (replace(stylecode, ' ', '') AS stylecode) FROM import_lines)
    GROUP BY ALL
),
packed AS (
    SELECT
        entry_no, replace(stylecode, ' ', '') AS stylecode,
        CAST(sum(pieces) AS BIGINT) AS pieces, count(*) AS counted
    FROM (SELECT DISTINCT * FROM import_quantities WHERE pieces > 0)
    GROUP BY ALL
),
claimed AS (
    SELECT
        entry_no, replace(stylecode, ' ', '') AS stylecode, count(*) AS claims,
        count(*) FILTER (substituted = 1) AS substituted_claims
    FROM ${filed_claims}
    GROUP BY ALL
)
SELECT
    claimed.*, pieces AS imported_units,
    CASE
        WHEN coalesce(trim(claimed.entry_no), '') = '' THEN 'no_entry'
        WHEN entries.entry_no IS NULL THEN 'unknown_entry'
        WHEN lines IS NULL THEN 'style_not_on_entry'
        WHEN claims <= pieces THEN 'within'
        WHEN counted >= lines THEN 'overdrawn'
        ELSE 'quantity_unknown'
    END AS status,
    CASE status WHEN 'within' THEN 0 WHEN 'overdrawn' THEN claims - pieces END AS excess
FROM claimed
LEFT JOIN (SELECT DISTINCT entry_no FROM import_lines) AS entries USING (entry_no)
LEFT JOIN listed USING (entry_no, stylecode)
LEFT JOIN packed USING (entry_no, stylecode)
