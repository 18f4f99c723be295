-- Four pulls in turn, each over the units that had been dispatched by its day.
WITH all_units AS (FROM shipped_units),
first_pull AS (
    WITH shipped_units AS (FROM all_units WHERE rdate < DATE '2023-08-30')
    SELECT DATE '2023-08-30' AS pull_date, * FROM ${matched_exports}
    WHERE date_trunc('quarter', exportdate) = DATE '2023-01-01' AND destination <> 'PR'
),
second_pull AS (
    WITH shipped_units AS (FROM all_units WHERE rdate < DATE '2023-10-25')
    SELECT DATE '2023-10-25' AS pull_date, * FROM ${matched_exports}
    WHERE date_trunc('quarter', exportdate) = DATE '2023-04-01'
),
third_pull AS (
    WITH shipped_units AS (FROM all_units WHERE rdate < DATE '2024-02-22')
    SELECT DATE '2024-02-22' AS pull_date, * FROM ${matched_exports}
    WHERE date_trunc('quarter', exportdate) = DATE '2023-07-01'
),
fourth_pull AS (
    WITH shipped_units AS (FROM all_units WHERE rdate < DATE '2024-05-01')
    SELECT DATE '2024-05-01' AS pull_date, * FROM ${matched_exports}
    WHERE date_trunc('quarter', exportdate) = DATE '2023-10-01'
)
SELECT *
FROM (
    FROM first_pull UNION ALL FROM second_pull UNION ALL FROM third_pull UNION ALL FROM fourth_pull
)
WHERE destination NOT IN ('CA', 'CL', 'MX')
QUALIFY pull_date = min(pull_date) OVER (PARTITION BY serialnumber)
