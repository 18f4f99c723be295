-- Shipped units that have left the warehouse and have a serial number.
SELECT *, replace(serialnumber, 's', '') AS serial
FROM shipped_units
WHERE serial <> '' AND rdate >= DATE '2000-01-01'
