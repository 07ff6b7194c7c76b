-- Every version of each product's folded category and cost: one row per batch that changed it.
SELECT product_id, batch_id,
       last_value(product_category IGNORE NULLS) OVER w AS product_category,
       last_value(product_unit_cost IGNORE NULLS) OVER w AS product_unit_cost,
       last_value(product_discontinued IGNORE NULLS) OVER w AS product_discontinued
FROM (SELECT * FROM product WHERE product_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY batch_id, product_id ORDER BY product_updated_at DESC NULLS LAST, product_name DESC NULLS LAST, product_description DESC NULLS LAST, product_category DESC NULLS LAST, product_brand DESC NULLS LAST, product_preferred_supplier_id DESC NULLS LAST, product_unit_cost DESC NULLS LAST, product_dimension_length DESC NULLS LAST, product_dimension_width DESC NULLS LAST, product_dimension_height DESC NULLS LAST, product_introduced_date DESC NULLS LAST, product_discontinued DESC NULLS LAST, product_no_longer_offered DESC NULLS LAST, product_inserted_at DESC NULLS LAST) = 1)
WINDOW w AS (PARTITION BY product_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
