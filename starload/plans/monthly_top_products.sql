-- uses: counted_sales
-- The ten products with the highest net sales per month, both channels.
WITH per AS (
    SELECT sales_month, product_key, CAST(sum(signed_amount) AS DECIMAL(18, 2)) AS net_amount, count(*) AS lines
    FROM counted_sales WHERE product_key <> -1 GROUP BY 1, 2
)
SELECT sales_month, CAST(rank AS INTEGER) AS rank, product_key, net_amount, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_month ORDER BY net_amount DESC NULLS LAST, product_key) AS rank FROM per
) WHERE rank <= 10
