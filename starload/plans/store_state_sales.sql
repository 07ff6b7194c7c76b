-- uses: counted_sales, store_dimension_rows
-- In-store net sales per month and standardized store state.
SELECT c.sales_month,
       CASE WHEN c.store_key = -1 OR s.state IS NULL THEN 'UNKNOWN' ELSE s.state END AS state,
       count(DISTINCT c.store_key) AS stores, count(*) AS lines, CAST(sum(c.signed_amount) AS DECIMAL(18, 2)) AS net_amount
FROM counted_sales c LEFT JOIN store_dimension_rows s ON s.store_id = c.store_key
WHERE c.channel = 'store'
GROUP BY 1, 2
