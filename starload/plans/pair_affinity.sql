-- uses: counted_order_lines
-- The 100 product pairs bought together in the most counted web orders.
WITH items AS (SELECT DISTINCT order_id, order_line_item_product_id AS p FROM counted_order_lines WHERE order_line_item_product_id IS NOT NULL),
pairs AS (
    SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.p < b.p GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank, product_a, product_b, orders
FROM pairs ORDER BY orders DESC, product_a, product_b LIMIT 100
