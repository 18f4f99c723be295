-- Every notice against all earlier positive rates, of which the best is kept.
WITH rated AS (
    SELECT
        id, currency, amount, updatedate AS rate_date,
        CAST(if(currency = 'USD', 1, rate) AS DECIMAL(18, 6)) AS rate,
        CAST(CAST(receivedate AS DATE) - updatedate AS INTEGER) AS rate_age_days
    FROM chargebacks
    LEFT JOIN (FROM lookups WHERE kind = 'fx' AND rate > 0 AND code <> 'USD') AS fx
        ON code = currency AND updatedate <= CAST(receivedate AS DATE)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updatedate DESC, feedname DESC NULLS FIRST, fx.rate DESC
    ) = 1
)
SELECT *, CAST(amount AS DOUBLE) / CAST(rate AS DOUBLE) AS amount_usd FROM rated
