-- Each percentile is the wait at position ceil(level * n) of the ascending waits.
WITH waits AS (
    SELECT
        CAST(year(firstintlshipmentdate) AS INTEGER) AS export_year,
        CAST(date_diff('day', max(receivedate), firstintlshipmentdate) AS INTEGER) AS wait
    FROM ${serial_shipment_history} AS history
    JOIN ${serial_origin} AS origin ON origin.serialnumber = substr(history.serialnumber, 2)
    WHERE firstintlshipmentdate IS NOT NULL
    GROUP BY history.serialnumber, firstintlshipmentdate
)
SELECT
    export_year, count(*) AS serials, count(*) FILTER (wait > 365) AS over_365,
    list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50,
    list(wait ORDER BY wait)[(90 * count(*) + 99) // 100] AS p90,
    list(wait ORDER BY wait)[(99 * count(*) + 99) // 100] AS p99
FROM waits
GROUP BY export_year
