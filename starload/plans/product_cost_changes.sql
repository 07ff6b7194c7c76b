-- uses: product_versions
-- Every batch that changed a product's folded unit cost, with the relative change.
WITH o AS (
    SELECT product_id, batch_id, product_unit_cost AS new_cost,
           lag(product_unit_cost) OVER (PARTITION BY product_id ORDER BY batch_id) AS old_cost,
           lag(batch_id) OVER (PARTITION BY product_id ORDER BY batch_id) AS prev_batch
    FROM product_versions
)
SELECT product_id, batch_id, old_cost, new_cost,
       CASE WHEN old_cost <> 0 THEN (new_cost - old_cost) / old_cost END AS pct_change
FROM o WHERE prev_batch IS NOT NULL AND old_cost IS DISTINCT FROM new_cost
