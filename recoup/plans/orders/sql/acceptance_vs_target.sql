-- The shipped share of order value beside the greatest target of its band and segment.
WITH cells AS (
    SELECT
        CAST(date_trunc('month', orderdate) AS DATE) AS order_month, segment, pfraudrange,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount,
        CAST(coalesce(sum(amount) FILTER (is_shipped), 0) AS DECIMAL(28, 2)) AS shipped_amount
    FROM ${decided_orders}
    GROUP BY ALL
),
targeted AS (
    SELECT
        cells.*,
        if(amount > 0, CAST(shipped_amount AS DOUBLE) / CAST(amount AS DOUBLE), NULL) AS acceptance,
        max(CASE segment
            WHEN 'r_dom' THEN r_dom_target
            WHEN 'r_intl' THEN r_intl_target
            WHEN 'f_dom' THEN f_dom_target
            ELSE f_intl_target
        END) AS target
    FROM cells
    JOIN lookups ON kind = 'target' AND code = 'CB' AND lookups.pfraudrange = cells.pfraudrange
    GROUP BY ALL
)
SELECT *, if(amount > 0, shipped_amount < target * amount, NULL) AS below_target FROM targeted
