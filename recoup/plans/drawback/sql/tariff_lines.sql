-- Import lines with an allowed code, numbered from the newest; an undated line comes first.
WITH allowed AS (
    SELECT
        entry_no, hs_code, hs_code2, adv_rate, adv_rate2, unit_1, description, import_date,
        replace(stylecode, ' ', '') AS stylecode, po_numbers
    FROM import_lines
    SEMI JOIN lookups ON kind = 'tariff' AND code = hs_code
)
SELECT *, CAST(row_number() OVER newest_first AS INTEGER) AS rn
FROM allowed
WINDOW newest_first AS (
    PARTITION BY stylecode, po_numbers
    ORDER BY import_date DESC NULLS FIRST, entry_no, hs_code, hs_code2, adv_rate, adv_rate2,
        unit_1, description
)
