-- uses: customer_dimension_rows
-- Customers by decoded referral source and month they started, with how many are still active.
SELECT strftime(start_date, '%Y-%m') AS start_month, referral_type, count(*) AS customers,
       count(*) FILTER (WHERE is_active) AS active_customers
FROM customer_dimension_rows GROUP BY ALL
