-- Per table and batch: distinct rows dated before their batch day, or older than an earlier batch's row of the key.
SELECT * FROM (
SELECT 'ecom_customer' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.customer_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ecom_customer e WHERE e.customer_id = r.customer_id AND e.batch_id < r.batch_id AND e.customer_updated_at > r.customer_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM ecom_customer) r WHERE r.customer_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'customer_address' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.customer_address_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM customer_address e WHERE e.customer_address_id = r.customer_address_id AND e.batch_id < r.batch_id AND e.customer_address_updated_at > r.customer_address_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM customer_address) r WHERE r.customer_address_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'order1' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.order_line_item_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order1 e WHERE e.order_id = r.order_id AND e.batch_id < r.batch_id AND e.order_line_item_updated_at > r.order_line_item_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM order1) r WHERE r.order_line_item_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'order_line_item' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.order_line_item_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_line_item e WHERE e.order_line_item_id = r.order_line_item_id AND e.batch_id < r.batch_id AND e.order_line_item_updated_at > r.order_line_item_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM order_line_item) r WHERE r.order_line_item_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'product' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.product_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM product e WHERE e.product_id = r.product_id AND e.batch_id < r.batch_id AND e.product_updated_at > r.product_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM product) r WHERE r.product_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'inv_supplier' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.supplier_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM inv_supplier e WHERE e.supplier_id = r.supplier_id AND e.batch_id < r.batch_id AND e.supplier_updated_at > r.supplier_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM inv_supplier) r WHERE r.supplier_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'store' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.store_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM store e WHERE e.store_id = r.store_id AND e.batch_id < r.batch_id AND e.store_updated_at > r.store_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM store) r WHERE r.store_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'store_location' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.store_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM store_location e WHERE e.store_location_id = r.store_location_id AND e.batch_id < r.batch_id AND e.store_updated_at > r.store_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM store_location) r WHERE r.store_updated_at IS NOT NULL GROUP BY r.batch_id
UNION ALL
SELECT 'store_sales' AS source_table, r.batch_id,
       count(*) FILTER (WHERE CAST(r.store_sales_updated_at AS DATE) < DATE '2024-03-01' + CAST(r.batch_id - 1 AS INTEGER)) AS stale_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM store_sales e WHERE e.store_sales_id = r.store_sales_id AND e.batch_id < r.batch_id AND e.store_sales_updated_at > r.store_sales_updated_at)) AS backwards_rows
FROM (SELECT DISTINCT * FROM store_sales) r WHERE r.store_sales_updated_at IS NOT NULL GROUP BY r.batch_id
) WHERE stale_rows > 0 OR backwards_rows > 0
