-- Source rows that break basic rules, with every reason found per (table, key, batch).
WITH cust AS (SELECT DISTINCT customer_id FROM ecom_customer WHERE customer_id IS NOT NULL),
ord AS (SELECT DISTINCT order_id FROM order1 WHERE order_id IS NOT NULL),
prod AS (SELECT DISTINCT product_id FROM product WHERE product_id IS NOT NULL),
sto AS (SELECT DISTINCT store_id FROM store WHERE store_id IS NOT NULL),
reasons AS (
    SELECT 'customer_address' AS source_table, a.customer_address_id AS source_key, a.batch_id, unnest([
        CASE WHEN a.customer_id IS NULL THEN 'null_parent' END,
        CASE WHEN a.customer_id IS NOT NULL AND a.customer_id NOT IN (SELECT customer_id FROM cust) THEN 'orphan_customer' END,
        CASE WHEN a.customer_address_type IS NULL OR a.customer_address_type NOT IN ('B', 'S') THEN 'bad_type' END,
        CASE WHEN NOT coalesce(regexp_matches(a.customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z'), false) THEN 'malformed_address' END
    ]) AS reason FROM customer_address a
    UNION ALL
    SELECT 'order1', o.order_id, o.batch_id, unnest([
        CASE WHEN o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM cust) THEN 'orphan_customer' END
    ]) FROM order1 o
    UNION ALL
    SELECT 'order_line_item', l.order_line_item_id, l.batch_id, unnest([
        CASE WHEN l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM ord) THEN 'orphan_order' END,
        CASE WHEN l.order_line_item_product_id IS NOT NULL AND l.order_line_item_product_id NOT IN (SELECT product_id FROM prod) THEN 'orphan_product' END,
        CASE WHEN l.order_line_item_quantity IS NULL OR l.order_line_item_quantity < 1 THEN 'bad_quantity' END
    ]) FROM order_line_item l
    UNION ALL
    SELECT 'store_sales', s.store_sales_id, s.batch_id, unnest([
        CASE WHEN s.store_sales_store_id IS NOT NULL AND s.store_sales_store_id NOT IN (SELECT store_id FROM sto) THEN 'orphan_store' END,
        CASE WHEN s.store_sales_product_id IS NOT NULL AND s.store_sales_product_id NOT IN (SELECT product_id FROM prod) THEN 'orphan_product' END,
        CASE WHEN s.store_sales_quantity IS NULL OR s.store_sales_quantity < 1 THEN 'bad_quantity' END
    ]) FROM store_sales s
)
SELECT source_table, source_key, batch_id, list_sort(list_distinct(list(reason))) AS reasons
FROM reasons WHERE reason IS NOT NULL
GROUP BY source_table, source_key, batch_id
