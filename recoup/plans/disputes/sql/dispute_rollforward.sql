-- Every case against every month since the first one opened.
WITH cases AS (
    SELECT
        status, amount_usd IS NULL AS unpriced,
        CAST(CAST(rate AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS millionths,
        CAST(abs(CAST(source_amount AS DECIMAL(38, 2))) * 100 AS HUGEINT) AS cents,
        sign(source_amount) * ((2000000 * cents + millionths) // (2 * millionths)) * 0.01 AS value,
        (
            SELECT CAST(min(receivedate) AS DATE) FROM chargebacks AS notice
            WHERE notice.invoice = priced.invoice AND notice.receivedate >= DATE '2017-01-01'
        ) AS opened_on,
        if(
            status IN ('Dropped', 'Charged back'),
            CAST(greatest(receivedate, chargebackdate, settledate) AS DATE), DATE 'infinity'
        ) AS closed_on
    FROM ${priced_chargebacks} AS priced
),
months AS (
    SELECT CAST(range AS DATE) AS close_month, last_day(range) AS month_end
    FROM range(DATE '2017-01-01', DATE '2024-05-01', INTERVAL 1 MONTH)
),
seen AS (
    SELECT
        *, closed_on > month_end AS stays,
        if(closed_on BETWEEN close_month AND month_end, status, NULL) AS closed_as
    FROM months JOIN cases ON opened_on <= month_end
),
totals AS (
    SELECT
        close_month,
        sum(value) FILTER (opened_on >= close_month) AS opened,
        sum(value) FILTER (closed_as = 'Dropped') AS dropped,
        sum(value) FILTER (closed_as = 'Charged back') AS chargedback,
        sum(value) FILTER (stays) AS closing,
        sum(value) FILTER (stays AND month_end - opened_on > 90) AS over_90,
        count(*) FILTER (stays) AS open_cases,
        count(*) FILTER (stays AND unpriced) AS unpriced_cases
    FROM seen
    GROUP BY close_month
)
SELECT
    close_month,
    CAST(coalesce(COLUMNS(* EXCLUDE (close_month, open_cases, unpriced_cases)), 0)
        AS DECIMAL(28, 2)),
    open_cases, unpriced_cases
FROM (SELECT lag(closing) OVER (ORDER BY close_month) AS opening, * FROM totals)
