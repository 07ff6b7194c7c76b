-- Per store and day: sales, net quantity and amount over the current image of each store sale.
WITH s AS (SELECT * FROM store_sales WHERE store_sales_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store_sales_id ORDER BY batch_id DESC, store_sales_updated_at DESC NULLS LAST, store_sales_store_id DESC NULLS LAST, store_sales_product_id DESC NULLS LAST, store_sales_quantity DESC NULLS LAST, store_sales_unit_price DESC NULLS LAST, store_sales_total_price DESC NULLS LAST, store_sales_transaction_type DESC NULLS LAST, store_sales_transaction_date DESC NULLS LAST, store_sales_cc_number DESC NULLS LAST, store_sales_loyalty_number DESC NULLS LAST, store_sales_inserted_at DESC NULLS LAST) = 1),
t AS (
    SELECT *, CASE upper(trim(store_sales_transaction_type)) WHEN 'SALE' THEN 1 WHEN 'RETURN' THEN -1 END AS sign FROM s
)
SELECT store_sales_store_id, store_sales_transaction_date, count(*) AS sales,
       CAST(sum(store_sales_quantity * sign) AS BIGINT) AS net_quantity,
       CAST(coalesce(sum(round(CAST(store_sales_quantity AS DECIMAL(38, 0)) * CAST(store_sales_unit_price AS DECIMAL(30, 10)), 2) * sign), 0) AS DECIMAL(18, 2)) AS net_amount
FROM t WHERE sign IS NOT NULL GROUP BY 1, 2
