-- uses: customer_dimension_rows
-- How in-store sales resolve to customers through loyalty numbers, per month.
WITH s AS (SELECT * FROM store_sales WHERE store_sales_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store_sales_id ORDER BY batch_id DESC, store_sales_updated_at DESC NULLS LAST, store_sales_store_id DESC NULLS LAST, store_sales_product_id DESC NULLS LAST, store_sales_quantity DESC NULLS LAST, store_sales_unit_price DESC NULLS LAST, store_sales_total_price DESC NULLS LAST, store_sales_transaction_type DESC NULLS LAST, store_sales_transaction_date DESC NULLS LAST, store_sales_cc_number DESC NULLS LAST, store_sales_loyalty_number DESC NULLS LAST, store_sales_inserted_at DESC NULLS LAST) = 1),
owners AS (SELECT loyalty_number, count(*) AS n, min(customer_key) AS k FROM customer_dimension_rows WHERE loyalty_number IS NOT NULL GROUP BY 1),
t AS (
    SELECT strftime(s.store_sales_transaction_date, '%Y-%m') AS sales_month,
           CASE WHEN s.store_sales_loyalty_number IS NULL THEN 'no_number' WHEN w.n = 1 THEN 'matched'
                WHEN w.n >= 2 THEN 'ambiguous' ELSE 'unknown' END AS status, w.k
    FROM s LEFT JOIN owners w ON w.loyalty_number = s.store_sales_loyalty_number
)
SELECT sales_month, status, count(*) AS sales, count(DISTINCT k) FILTER (WHERE status = 'matched') AS customers
FROM t GROUP BY 1, 2
