-- The best-rated line per tariff code on each style's first dutiable entry and order.
SELECT stylecode, hs_code, entry_no, hs_code2, adv_rate, adv_rate2, unit_1, description
FROM ${first_dutiable_entry} AS chosen
LEFT JOIN ${tariff_lines} AS lines USING (stylecode, entry_no, po_numbers)
QUALIFY row_number() OVER (
    PARTITION BY stylecode, hs_code
    ORDER BY adv_rate DESC NULLS FIRST, hs_code2, adv_rate2, unit_1, description
) = 1
