-- Each style's earliest line that paid duty, and the best-rated order on that line's entry.
WITH lines AS ${tariff_lines},
earliest AS (
    SELECT DISTINCT ON (stylecode) stylecode, entry_no, import_date
    FROM lines
    WHERE adv_rate > 0
    ORDER BY stylecode, import_date, entry_no
)
SELECT earliest.*, lines.po_numbers
FROM earliest JOIN lines USING (stylecode, entry_no)
QUALIFY row_number() OVER (
    PARTITION BY earliest.stylecode ORDER BY lines.adv_rate DESC NULLS FIRST, lines.po_numbers
) = 1
