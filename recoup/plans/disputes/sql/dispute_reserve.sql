-- The amount at risk times the smoothed share of decided disputes that were lost.
WITH cases AS (
    SELECT
        coalesce(gateway, 'Others') AS gateway,
        coalesce(regexp_matches(reasoncode, '(?s)^[Rr].[Ff]'), false) AS fraud,
        status, currency, source_amount, amount_usd,
        (status IN ('Dropped', 'Charged back') OR approved = 'Yes' AND fraud) IS NOT TRUE AS exposed
    FROM ${priced_chargebacks} AS notice
    JOIN ${chargeback_exposure} AS exposure USING (id)
    LEFT JOIN ${order_payment_labels} AS labels USING (transactionid)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY transactionid DESC) = 1
),
rateless AS (
    SELECT gateway, fraud, coalesce(currency, '?') || ' ' || sum(source_amount) AS written
    FROM cases
    WHERE exposed AND amount_usd IS NULL AND source_amount IS NOT NULL
    GROUP BY gateway, fraud, currency
),
kinds AS (
    SELECT fraud, avg(if(status = 'Charged back', 1, 0)) AS usual
    FROM cases
    WHERE status IN ('Dropped', 'Charged back')
    GROUP BY fraud
),
totals AS (
    SELECT
        gateway, fraud, count(*) AS cases, count(*) FILTER (status = 'Dropped') AS won,
        count(*) FILTER (status = 'Charged back') AS lost,
        coalesce(sum(amount_usd) FILTER (exposed), 0) AS at_risk
    FROM cases
    GROUP BY ALL
)
SELECT
    totals.*,
    ARRAY(
        SELECT written FROM rateless
        WHERE rateless.gateway = totals.gateway AND rateless.fraud = totals.fraud
        ORDER BY written
    ) AS unpriced,
    (lost + 20 * usual) / (won + lost + 20) AS loss_chance,
    at_risk * loss_chance AS reserve
FROM totals LEFT JOIN kinds USING (fraud)
