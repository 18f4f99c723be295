-- Unit cost times duty rate, summed per quarter and entry.
WITH rates AS (SELECT entry_no, hs_code, max(adv_rate) AS rate FROM import_lines GROUP BY ALL),
costs AS (
    SELECT left(serialnumber, 30) AS serial, CAST(max(cost) AS DECIMAL(30, 2)) AS cost
    FROM inventory_items
    GROUP BY ALL
)
SELECT
    quarter, entry_no, count(*) AS claims, count(cost * rate) AS priced_claims,
    CAST(round(coalesce(sum(cost * rate), 0), 2) AS DECIMAL(28, 2)) AS duty
FROM ${claims_by_quarter} AS claim
LEFT JOIN rates USING (entry_no, hs_code)
LEFT JOIN costs ON costs.serial = replace(claim.serialnumber, 's', '')
WHERE book = 'filed'
GROUP BY ALL
