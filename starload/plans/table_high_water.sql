-- Row count, distinct keys and next free key of each source table.
SELECT 'ecom_customer' AS source_table, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys, max(customer_id) AS max_key, coalesce(max(customer_id), 0) + 1 AS next_key FROM ecom_customer
UNION ALL SELECT 'customer_address', count(*), count(DISTINCT customer_address_id), max(customer_address_id), coalesce(max(customer_address_id), 0) + 1 FROM customer_address
UNION ALL SELECT 'order1', count(*), count(DISTINCT order_id), max(order_id), coalesce(max(order_id), 0) + 1 FROM order1
UNION ALL SELECT 'order_line_item', count(*), count(DISTINCT order_line_item_id), max(order_line_item_id), coalesce(max(order_line_item_id), 0) + 1 FROM order_line_item
UNION ALL SELECT 'product', count(*), count(DISTINCT product_id), max(product_id), coalesce(max(product_id), 0) + 1 FROM product
UNION ALL SELECT 'inv_supplier', count(*), count(DISTINCT supplier_id), max(supplier_id), coalesce(max(supplier_id), 0) + 1 FROM inv_supplier
UNION ALL SELECT 'store', count(*), count(DISTINCT store_id), max(store_id), coalesce(max(store_id), 0) + 1 FROM store
UNION ALL SELECT 'store_location', count(*), count(DISTINCT store_location_id), max(store_location_id), coalesce(max(store_location_id), 0) + 1 FROM store_location
UNION ALL SELECT 'store_sales', count(*), count(DISTINCT store_sales_id), max(store_sales_id), coalesce(max(store_sales_id), 0) + 1 FROM store_sales
