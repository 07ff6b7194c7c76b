-- Rows and distinct keys of every source table in every batch from 1 to the largest, empty batches included.
WITH batches AS (SELECT CAST(unnest(range(1, (SELECT max(m) FROM (SELECT max(batch_id) AS m FROM ecom_customer UNION ALL SELECT max(batch_id) AS m FROM customer_address UNION ALL SELECT max(batch_id) AS m FROM order1 UNION ALL SELECT max(batch_id) AS m FROM order_line_item UNION ALL SELECT max(batch_id) AS m FROM product UNION ALL SELECT max(batch_id) AS m FROM inv_supplier UNION ALL SELECT max(batch_id) AS m FROM store UNION ALL SELECT max(batch_id) AS m FROM store_location UNION ALL SELECT max(batch_id) AS m FROM store_sales)) + 1)) AS BIGINT) AS batch_id)
SELECT 'ecom_customer' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.customer_id) AS distinct_keys FROM batches b LEFT JOIN ecom_customer t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'customer_address' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.customer_address_id) AS distinct_keys FROM batches b LEFT JOIN customer_address t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'order1' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.order_id) AS distinct_keys FROM batches b LEFT JOIN order1 t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'order_line_item' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.order_line_item_id) AS distinct_keys FROM batches b LEFT JOIN order_line_item t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'product' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.product_id) AS distinct_keys FROM batches b LEFT JOIN product t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'inv_supplier' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.supplier_id) AS distinct_keys FROM batches b LEFT JOIN inv_supplier t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'store' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.store_id) AS distinct_keys FROM batches b LEFT JOIN store t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'store_location' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.store_location_id) AS distinct_keys FROM batches b LEFT JOIN store_location t ON t.batch_id = b.batch_id GROUP BY b.batch_id
UNION ALL
SELECT 'store_sales' AS source_table, b.batch_id, count(t.batch_id) AS rows_staged, count(DISTINCT t.store_sales_id) AS distinct_keys FROM batches b LEFT JOIN store_sales t ON t.batch_id = b.batch_id GROUP BY b.batch_id
