-- The sales fact: one row per current web order line and per current store sale.
WITH o AS (SELECT * FROM order1 WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_shipping_address_id DESC NULLS LAST, order_special_instructions DESC NULLS LAST, order_shipping_cost DESC NULLS LAST, order_execution_time DESC NULLS LAST, order_cancelled DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1),
l AS (SELECT * FROM order_line_item WHERE order_line_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, order_id DESC NULLS LAST, order_line_item_product_id DESC NULLS LAST, order_line_item_quantity DESC NULLS LAST, order_line_item_unit_price DESC NULLS LAST, order_line_item_total_price DESC NULLS LAST, order_line_comments DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1),
s AS (SELECT * FROM store_sales WHERE store_sales_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store_sales_id ORDER BY batch_id DESC, store_sales_updated_at DESC NULLS LAST, store_sales_store_id DESC NULLS LAST, store_sales_product_id DESC NULLS LAST, store_sales_quantity DESC NULLS LAST, store_sales_unit_price DESC NULLS LAST, store_sales_total_price DESC NULLS LAST, store_sales_transaction_type DESC NULLS LAST, store_sales_transaction_date DESC NULLS LAST, store_sales_cc_number DESC NULLS LAST, store_sales_loyalty_number DESC NULLS LAST, store_sales_inserted_at DESC NULLS LAST) = 1),
c AS (
    SELECT * FROM ecom_customer WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, customer_id ORDER BY customer_updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, customer_user_id DESC NULLS LAST, customer_password DESC NULLS LAST, customer_email DESC NULLS LAST, customer_referral_type DESC NULLS LAST, customer_sex DESC NULLS LAST, customer_date_of_birth DESC NULLS LAST, customer_loyalty_number DESC NULLS LAST, customer_credit_card_number DESC NULLS LAST, customer_is_preferred DESC NULLS LAST, customer_is_active DESC NULLS LAST, customer_inserted_at DESC NULLS LAST) = 1
),
dim AS (
    SELECT customer_id AS customer_key,
           arg_max(customer_loyalty_number, batch_id) FILTER (WHERE customer_loyalty_number IS NOT NULL) AS loyalty_number
    FROM c GROUP BY customer_id
),
owners AS (SELECT loyalty_number, count(*) AS n, min(customer_key) AS k FROM dim WHERE loyalty_number IS NOT NULL GROUP BY 1),
products AS (SELECT DISTINCT product_id FROM product WHERE product_id IS NOT NULL),
stores AS (SELECT DISTINCT store_id FROM store WHERE store_id IS NOT NULL)
SELECT 'online' AS channel, l.order_line_item_id AS source_id, l.order_id,
       CAST(year(o.order_execution_time) * 10000 + month(o.order_execution_time) * 100 + day(o.order_execution_time) AS INTEGER) AS date_key,
       CASE WHEN d.customer_key IS NOT NULL THEN o.customer_id ELSE -1 END AS customer_key,
       CASE WHEN p.product_id IS NOT NULL THEN l.order_line_item_product_id ELSE -1 END AS product_key,
       -1 AS store_key,
       l.order_line_item_quantity AS quantity,
       CAST(round(CAST(l.order_line_item_unit_price AS DECIMAL(30, 10)), 2) AS DECIMAL(18, 2)) AS unit_price,
       CAST(round(CAST(l.order_line_item_quantity AS DECIMAL(38, 0)) * CAST(l.order_line_item_unit_price AS DECIMAL(30, 10)), 2) AS DECIMAL(18, 2)) AS amount,
       'SALE' AS transaction_type,
       coalesce(o.order_cancelled, false) AS is_cancelled
FROM l
LEFT JOIN o ON o.order_id = l.order_id
LEFT JOIN dim d ON d.customer_key = o.customer_id
LEFT JOIN products p ON p.product_id = l.order_line_item_product_id
UNION ALL
SELECT 'store', s.store_sales_id, NULL,
       CAST(year(s.store_sales_transaction_date) * 10000 + month(s.store_sales_transaction_date) * 100 + day(s.store_sales_transaction_date) AS INTEGER),
       CASE WHEN w.n = 1 THEN w.k ELSE -1 END,
       CASE WHEN p.product_id IS NOT NULL THEN s.store_sales_product_id ELSE -1 END,
       CASE WHEN st.store_id IS NOT NULL THEN s.store_sales_store_id ELSE -1 END,
       s.store_sales_quantity,
       CAST(round(CAST(s.store_sales_unit_price AS DECIMAL(30, 10)), 2) AS DECIMAL(18, 2)),
       CAST(round(CAST(s.store_sales_quantity AS DECIMAL(38, 0)) * CAST(s.store_sales_unit_price AS DECIMAL(30, 10)), 2) AS DECIMAL(18, 2)),
       upper(trim(s.store_sales_transaction_type)),
       false
FROM s
LEFT JOIN owners w ON w.loyalty_number = s.store_sales_loyalty_number
LEFT JOIN products p ON p.product_id = s.store_sales_product_id
LEFT JOIN stores st ON st.store_id = s.store_sales_store_id
