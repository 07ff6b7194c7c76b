-- uses: product_versions
-- Periods in which each product carried each folded category.
WITH o AS (
    SELECT *, lag(batch_id) OVER (PARTITION BY product_id ORDER BY batch_id) AS prev_batch,
              lag(product_category) OVER (PARTITION BY product_id ORDER BY batch_id) AS prev_category
    FROM product_versions
),
opened AS (SELECT * FROM o WHERE prev_batch IS NULL OR prev_category IS DISTINCT FROM product_category)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY batch_id) AS INTEGER) AS version,
       batch_id AS valid_from_batch, lead(batch_id) OVER (PARTITION BY product_id ORDER BY batch_id) AS valid_to_batch,
       product_category
FROM opened
