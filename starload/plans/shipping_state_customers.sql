-- uses: customer_dimension_rows
-- Customers per shipping state, with active and preferred counts.
SELECT shipping_state, count(*) AS customers, count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) FILTER (WHERE is_preferred) AS preferred_customers
FROM customer_dimension_rows GROUP BY shipping_state
