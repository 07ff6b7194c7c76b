-- Rows that waited for what they name, with the batch that released them.
WITH customers AS (SELECT customer_id AS id, min(batch_id) AS first FROM ecom_customer GROUP BY 1),
products AS (SELECT product_id AS id, min(batch_id) AS first FROM product GROUP BY 1),
stores AS (SELECT store_id AS id, min(batch_id) AS first FROM store GROUP BY 1),
needs AS (
  SELECT 'customer_address' AS source_table, customer_address_id AS source_key, batch_id, 'customer' AS what, first
  FROM customer_address LEFT JOIN customers ON id = customer_id WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'order1', order_id, batch_id, 'customer', first
  FROM order1 LEFT JOIN customers ON id = customer_id WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'store_sales', store_sales_id, batch_id, 'store', first
  FROM store_sales LEFT JOIN stores ON id = store_sales_store_id WHERE store_sales_store_id IS NOT NULL
  UNION ALL
  SELECT 'store_sales', store_sales_id, batch_id, 'product', first
  FROM store_sales LEFT JOIN products ON id = store_sales_product_id WHERE store_sales_product_id IS NOT NULL
  UNION ALL
  SELECT 'order_line_item', order_line_item_id, batch_id, 'product', first
  FROM order_line_item LEFT JOIN products ON id = order_line_item_product_id WHERE order_line_item_product_id IS NOT NULL
),
order_batches AS (
  SELECT order_id, batch_id, CASE WHEN bool_and(customer_id IS NULL OR first IS NOT NULL) THEN max(greatest(batch_id, coalesce(first, 0))) END AS released
  FROM order1 LEFT JOIN customers ON id = customer_id GROUP BY ALL
),
orders AS (SELECT order_id AS id, min(released) AS first FROM order_batches GROUP BY 1),
every_need AS (
  FROM needs
  UNION ALL
  SELECT 'order_line_item', order_line_item_id, batch_id, 'order', first
  FROM order_line_item LEFT JOIN orders ON id = order_id WHERE order_id IS NOT NULL
)
SELECT source_table, source_key, batch_id,
  CASE WHEN count(first) = count(*) THEN max(first) END AS released_batch_id,
  list_sort(list(DISTINCT what) FILTER (first IS NULL OR first > batch_id)) AS missing
FROM every_need
GROUP BY ALL
HAVING bool_or(first IS NULL OR first > batch_id)
