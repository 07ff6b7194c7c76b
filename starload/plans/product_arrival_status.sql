-- Sales whose product was not yet known when the sale arrived: later resolved or never.
WITH l AS (SELECT * FROM order_line_item WHERE order_line_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, order_id DESC NULLS LAST, order_line_item_product_id DESC NULLS LAST, order_line_item_quantity DESC NULLS LAST, order_line_item_unit_price DESC NULLS LAST, order_line_item_total_price DESC NULLS LAST, order_line_comments DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1),
s AS (SELECT * FROM store_sales WHERE store_sales_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store_sales_id ORDER BY batch_id DESC, store_sales_updated_at DESC NULLS LAST, store_sales_store_id DESC NULLS LAST, store_sales_product_id DESC NULLS LAST, store_sales_quantity DESC NULLS LAST, store_sales_unit_price DESC NULLS LAST, store_sales_total_price DESC NULLS LAST, store_sales_transaction_type DESC NULLS LAST, store_sales_transaction_date DESC NULLS LAST, store_sales_cc_number DESC NULLS LAST, store_sales_loyalty_number DESC NULLS LAST, store_sales_inserted_at DESC NULLS LAST) = 1),
sales AS (
    SELECT 'online' AS channel, l.order_line_item_product_id AS product_id,
           (SELECT min(batch_id) FROM order_line_item x WHERE x.order_line_item_id = l.order_line_item_id) AS arrival_batch_id
    FROM l
    UNION ALL
    SELECT 'store', s.store_sales_product_id,
           (SELECT min(batch_id) FROM store_sales x WHERE x.store_sales_id = s.store_sales_id)
    FROM s
),
known AS (SELECT product_id, min(batch_id) AS first_batch FROM product WHERE product_id IS NOT NULL GROUP BY 1),
t AS (
    SELECT arrival_batch_id, channel,
           CASE WHEN k.first_batch IS NULL THEN 'missing' WHEN k.first_batch > arrival_batch_id THEN 'late' END AS status
    FROM sales LEFT JOIN known k USING (product_id)
)
SELECT arrival_batch_id, channel, status, count(*) AS sales FROM t WHERE status IS NOT NULL GROUP BY 1, 2, 3
