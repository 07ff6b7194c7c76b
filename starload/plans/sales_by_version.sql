-- uses: sales_fact_rows, tracked_customer_versions, product_category_periods
-- Every sale with its customer's and product's version on the day of sale; sales before the first version take the first.
WITH f AS (
    SELECT channel, source_id, customer_key, product_key,
           CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) - DATE '2024-03-01' + 1 AS b
    FROM sales_fact_rows
)
SELECT f.channel, f.source_id, f.customer_key, c.version AS customer_version, c.shipping_state, f.product_key,
       p.version AS product_version, p.product_category
FROM f
LEFT JOIN tracked_customer_versions c ON c.customer_key = f.customer_key
    AND (f.b >= c.valid_from_batch OR c.version = 1) AND b IS NOT NULL AND (c.valid_to_batch IS NULL OR f.b < c.valid_to_batch)
LEFT JOIN product_category_periods p ON p.product_id = f.product_key
    AND (f.b >= p.valid_from_batch OR p.version = 1) AND b IS NOT NULL AND (p.valid_to_batch IS NULL OR f.b < p.valid_to_batch)
