-- uses: customer_dimension_rows, product_dimension_rows, store_dimension_rows, sale_calendar, sales_fact_rows
-- Rows of each published warehouse target after the last batch, and that batch.
WITH last AS (
    SELECT max(m) AS b FROM (
        SELECT max(batch_id) AS m FROM ecom_customer UNION ALL SELECT max(batch_id) FROM customer_address
        UNION ALL SELECT max(batch_id) FROM order1 UNION ALL SELECT max(batch_id) FROM order_line_item
        UNION ALL SELECT max(batch_id) FROM product UNION ALL SELECT max(batch_id) FROM inv_supplier
        UNION ALL SELECT max(batch_id) FROM store UNION ALL SELECT max(batch_id) FROM store_location
        UNION ALL SELECT max(batch_id) FROM store_sales)
)
SELECT 'customer_dim' AS target, (SELECT count(*) FROM customer_dimension_rows) AS rows, (SELECT b FROM last) AS last_batch_id
UNION ALL SELECT 'product_dim', (SELECT count(*) FROM product_dimension_rows), (SELECT b FROM last)
UNION ALL SELECT 'store_dim', (SELECT count(*) FROM store_dimension_rows), (SELECT b FROM last)
UNION ALL SELECT 'date_dim', (SELECT count(*) FROM sale_calendar), (SELECT b FROM last)
UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM sales_fact_rows), (SELECT b FROM last)
