-- For every order month and age up to April 2024: the orders disputed by then.
WITH sales AS (
    SELECT sale, CAST(date_trunc('month', min(orderdate)) AS DATE) AS order_month
    FROM ${shipped_sales}
    WHERE orderdate >= DATE '2017-01-01' AND orderdate < DATE '2024-05-01'
    GROUP BY sale
),
first_notices AS (
    SELECT sale, CAST(min(receivedate) AS DATE) AS disputed_on
    FROM ${invoiced_notices}
    WHERE receivedate < DATE '2024-05-01'
    GROUP BY sale
),
delays AS (
    SELECT
        order_month,
        if(disputed_on < order_month, 0, date_diff('month', order_month, disputed_on)) AS delay,
        count(*) AS sales
    FROM sales LEFT JOIN first_notices USING (sale)
    GROUP BY ALL
),
aged AS (
    SELECT *, unnest(generate_series(0, date_diff('month', order_month, DATE '2024-04-01'))) AS age
    FROM delays
)
SELECT
    order_month, CAST(age AS INTEGER) AS age, CAST(sum(sales) AS BIGINT) AS orders,
    CAST(sum(if(delay = age, sales, 0)) AS BIGINT) AS new_disputes,
    CAST(sum(if(delay <= age, sales, 0)) AS BIGINT) AS disputes,
    disputes / orders AS rate
FROM aged
GROUP BY order_month, age
