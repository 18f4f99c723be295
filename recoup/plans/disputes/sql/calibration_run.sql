-- Size and total amount of the three calibration tables.
SELECT table_name, row_count, CAST(coalesce(total, 0) AS DECIMAL(38, 2)) AS amount_total
FROM (
    SELECT 'acceptance_rate', count(*), sum(amount) FROM ${acceptance_rate}
    UNION ALL
    SELECT 'monthly_chargeback_rate', count(*), sum(amount) FROM ${monthly_chargeback_rate}
    UNION ALL
    SELECT 'chargeback_details', count(*), sum(amount) FROM ${chargeback_details}
) AS stored (table_name, row_count, total)
