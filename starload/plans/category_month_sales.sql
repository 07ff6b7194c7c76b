-- uses: counted_sales, product_dimension_rows
-- Net sales per month and trimmed, upper-cased product category across both channels.
SELECT c.sales_month,
       CASE WHEN c.product_key = -1 OR p.product_category IS NULL THEN 'UNKNOWN' ELSE upper(trim(p.product_category)) END AS category,
       count(*) AS lines, CAST(sum(c.signed_quantity) AS BIGINT) AS net_quantity, CAST(sum(c.signed_amount) AS DECIMAL(18, 2)) AS net_amount
FROM counted_sales c LEFT JOIN product_dimension_rows p ON p.product_id = c.product_key
GROUP BY 1, 2
