-- uses: product_dimension_rows
-- Per preferred supplier: products depending on it and how many are still offered.
SELECT product_preferred_supplier_id AS supplier_id, any_value(supplier_name) AS supplier_name,
       any_value(supplier_is_active) AS supplier_is_active,
       product_preferred_supplier_id IN (SELECT supplier_id FROM inv_supplier WHERE supplier_id IS NOT NULL) AS is_known,
       count(*) AS products,
       count(*) FILTER (WHERE NOT coalesce(product_discontinued, false) AND NOT coalesce(product_no_longer_offered, false)) AS offered_products
FROM product_dimension_rows WHERE product_preferred_supplier_id IS NOT NULL
GROUP BY product_preferred_supplier_id
