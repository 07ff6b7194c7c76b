-- One row per day from the first to the last sale date of both channels.
WITH d AS (
    SELECT CAST(order_execution_time AS DATE) AS d FROM order1 WHERE order_execution_time IS NOT NULL
    UNION ALL SELECT store_sales_transaction_date FROM store_sales WHERE store_sales_transaction_date IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM d)
SELECT CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS INTEGER) AS date_key,
       calendar_date, year(calendar_date) AS year, quarter(calendar_date) AS quarter, month(calendar_date) AS month,
       monthname(calendar_date) AS month_name, day(calendar_date) AS day_of_month,
       isodow(calendar_date) AS iso_day_of_week, weekofyear(calendar_date) AS iso_week, isoyear(calendar_date) AS iso_year,
       isodow(calendar_date) >= 6 AS is_weekend
FROM days
