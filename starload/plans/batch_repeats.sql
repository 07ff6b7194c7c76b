-- Exact repeats and conflicting versions of a key within each batch of every source table.
SELECT 'ecom_customer' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM ecom_customer) x WHERE x.batch_id = d.batch_id AND x.customer_id IS NOT NULL GROUP BY x.customer_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM ecom_customer GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'customer_address' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM customer_address) x WHERE x.batch_id = d.batch_id AND x.customer_address_id IS NOT NULL GROUP BY x.customer_address_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM customer_address GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'order1' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM order1) x WHERE x.batch_id = d.batch_id AND x.order_id IS NOT NULL GROUP BY x.order_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM order1 GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'order_line_item' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM order_line_item) x WHERE x.batch_id = d.batch_id AND x.order_line_item_id IS NOT NULL GROUP BY x.order_line_item_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM order_line_item GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'product' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM product) x WHERE x.batch_id = d.batch_id AND x.product_id IS NOT NULL GROUP BY x.product_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM product GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'inv_supplier' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM inv_supplier) x WHERE x.batch_id = d.batch_id AND x.supplier_id IS NOT NULL GROUP BY x.supplier_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM inv_supplier GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'store' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM store) x WHERE x.batch_id = d.batch_id AND x.store_id IS NOT NULL GROUP BY x.store_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM store GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'store_location' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM store_location) x WHERE x.batch_id = d.batch_id AND x.store_location_id IS NOT NULL GROUP BY x.store_location_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM store_location GROUP BY ALL) d GROUP BY batch_id
UNION ALL
SELECT 'store_sales' AS source_table, batch_id, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM store_sales) x WHERE x.batch_id = d.batch_id AND x.store_sales_id IS NOT NULL GROUP BY x.store_sales_id HAVING count(*) >= 2)) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM store_sales GROUP BY ALL) d GROUP BY batch_id
