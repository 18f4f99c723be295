-- Styles with more than one tariff code.
WITH lines AS (
    SELECT
        replace(stylecode, ' ', '') AS style, hs_code, adv_rate,
        count(*) OVER (PARTITION BY replace(stylecode, ' ', ''), hs_code) AS code_lines
    FROM import_lines
    WHERE style <> '' AND hs_code IS NOT NULL
)
SELECT
    style AS stylecode, list(DISTINCT hs_code ORDER BY hs_code) AS hs_codes,
    first(hs_code ORDER BY code_lines DESC, hs_code) AS usual_hs_code, count(*) AS line_count,
    min(adv_rate) AS min_rate, max(adv_rate) AS max_rate
FROM lines
GROUP BY style
HAVING count(DISTINCT hs_code) > 1
