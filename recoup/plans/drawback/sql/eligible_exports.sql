-- Own-brand serials last shipped abroad from 2021 to 2023, once per origin that is young enough.
SELECT DISTINCT
    history.*, history.ssales AS exportprice, origin.* EXCLUDE (serialnumber, cost)
FROM ${serial_shipment_history} AS history
LEFT JOIN ${serial_origin} AS origin ON origin.serialnumber = substr(history.serialnumber, 2)
WHERE us = 0 AND sstatus = 'shipped' AND isportfolio = 1
    AND year(exportdate) BETWEEN 2021 AND 2023
    AND (
        firstshipmentcountry_us = 0
        OR CAST(firstintlshipmentdate AS DATE) - CAST(receivedate AS DATE) <= 365
    )
