-- uses: product_versions
-- Sales made while their product, folded up to the sale's arrival batch, was flagged discontinued.
WITH l AS (SELECT * FROM order_line_item WHERE order_line_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, order_id DESC NULLS LAST, order_line_item_product_id DESC NULLS LAST, order_line_item_quantity DESC NULLS LAST, order_line_item_unit_price DESC NULLS LAST, order_line_item_total_price DESC NULLS LAST, order_line_comments DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1),
s AS (SELECT * FROM store_sales WHERE store_sales_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store_sales_id ORDER BY batch_id DESC, store_sales_updated_at DESC NULLS LAST, store_sales_store_id DESC NULLS LAST, store_sales_product_id DESC NULLS LAST, store_sales_quantity DESC NULLS LAST, store_sales_unit_price DESC NULLS LAST, store_sales_total_price DESC NULLS LAST, store_sales_transaction_type DESC NULLS LAST, store_sales_transaction_date DESC NULLS LAST, store_sales_cc_number DESC NULLS LAST, store_sales_loyalty_number DESC NULLS LAST, store_sales_inserted_at DESC NULLS LAST) = 1),
sales AS (
    SELECT l.order_line_item_product_id AS product_id, l.order_line_item_quantity AS quantity, l.order_line_item_unit_price AS price,
           (SELECT min(batch_id) FROM order_line_item x WHERE x.order_line_item_id = l.order_line_item_id) AS arrival
    FROM l
    UNION ALL
    SELECT s.store_sales_product_id, s.store_sales_quantity, s.store_sales_unit_price,
           (SELECT min(batch_id) FROM store_sales x WHERE x.store_sales_id = s.store_sales_id)
    FROM s
),
state AS (
    SELECT sales.*, (SELECT arg_max(v.product_discontinued, v.batch_id) FROM product_versions v
                     WHERE v.product_id = sales.product_id AND v.batch_id <= sales.arrival) AS discontinued
    FROM sales WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS sold_lines, CAST(sum(quantity) AS BIGINT) AS sold_quantity,
       CAST(coalesce(sum(round(CAST(quantity AS DECIMAL(38, 0)) * CAST(price AS DECIMAL(30, 10)), 2)), 0) AS DECIMAL(18, 2)) AS sold_amount
FROM state WHERE discontinued GROUP BY product_id
