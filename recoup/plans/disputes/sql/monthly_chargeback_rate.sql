-- Booked costs from July 2017 to May 2024, each with the order volume of its segment.
WITH costs AS (
    SELECT
        yr, mo, code AS site, gateway, payment, region, pfraudrange AS pfraud_bucket, cb_count,
        cb_cost
    FROM lookups
    WHERE kind = 'cost' AND mo BETWEEN 1 AND 12
        AND CAST(yr AS BIGINT) * 100 + mo BETWEEN 201707 AND 202405
)
SELECT *
FROM costs
LEFT JOIN ${monthly_order_volume} AS volume
    ON orderyr = yr AND ordermon = mo AND sitear = site AND gatewayar = gateway
    AND paymentar = payment AND regionar = region AND pfraudrange = pfraud_bucket
