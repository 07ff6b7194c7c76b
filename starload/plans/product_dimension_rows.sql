-- The product dimension: products folded over batches, with the preferred supplier's folded name and status.
WITH p AS (
SELECT product_id, min(batch_id) AS first_batch_id,
       arg_max(product_name, batch_id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
       arg_max(product_category, batch_id) FILTER (WHERE product_category IS NOT NULL) AS product_category,
       arg_max(product_brand, batch_id) FILTER (WHERE product_brand IS NOT NULL) AS product_brand,
       arg_max(product_preferred_supplier_id, batch_id) FILTER (WHERE product_preferred_supplier_id IS NOT NULL) AS product_preferred_supplier_id,
       arg_max(product_unit_cost, batch_id) FILTER (WHERE product_unit_cost IS NOT NULL) AS product_unit_cost,
       arg_max(product_discontinued, batch_id) FILTER (WHERE product_discontinued IS NOT NULL) AS product_discontinued,
       arg_max(product_no_longer_offered, batch_id) FILTER (WHERE product_no_longer_offered IS NOT NULL) AS product_no_longer_offered,
       arg_min(product_inserted_at, batch_id) FILTER (WHERE product_inserted_at IS NOT NULL) AS first_inserted_at,
       arg_max(product_updated_at, batch_id) FILTER (WHERE product_updated_at IS NOT NULL) AS last_updated_at
FROM (
    SELECT * FROM product WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, product_id ORDER BY product_updated_at DESC NULLS LAST, product_name DESC NULLS LAST, product_description DESC NULLS LAST, product_category DESC NULLS LAST, product_brand DESC NULLS LAST, product_preferred_supplier_id DESC NULLS LAST, product_unit_cost DESC NULLS LAST, product_dimension_length DESC NULLS LAST, product_dimension_width DESC NULLS LAST, product_dimension_height DESC NULLS LAST, product_introduced_date DESC NULLS LAST, product_discontinued DESC NULLS LAST, product_no_longer_offered DESC NULLS LAST, product_inserted_at DESC NULLS LAST) = 1
) GROUP BY product_id
),
s AS (
SELECT supplier_id, min(batch_id) AS first_batch_id,
       arg_max(supplier_name, batch_id) FILTER (WHERE supplier_name IS NOT NULL) AS supplier_name,
       arg_max(supplier_is_active, batch_id) FILTER (WHERE supplier_is_active IS NOT NULL) AS supplier_is_active,
       arg_min(supplier_inserted_at, batch_id) FILTER (WHERE supplier_inserted_at IS NOT NULL) AS first_inserted_at,
       arg_max(supplier_updated_at, batch_id) AS last_updated_at
FROM (
    SELECT * FROM inv_supplier WHERE supplier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, supplier_id ORDER BY supplier_updated_at DESC NULLS LAST, supplier_name DESC NULLS LAST, supplier_address DESC NULLS LAST, supplier_primary_contact_name DESC NULLS LAST, supplier_primary_contact_phone DESC NULLS LAST, supplier_secondary_contact_name DESC NULLS LAST, supplier_secondary_contact_phone DESC NULLS LAST, supplier_web_site DESC NULLS LAST, supplier_introduction_date DESC NULLS LAST, supplier_is_preferred DESC NULLS LAST, supplier_is_active DESC NULLS LAST, supplier_inserted_at DESC NULLS LAST) = 1
) GROUP BY supplier_id
)
SELECT row_number() OVER (ORDER BY p.first_batch_id, p.product_id) AS product_surrogate_key,
       p.product_id, p.product_name, p.product_category, p.product_brand, p.product_unit_cost,
       p.product_discontinued, p.product_no_longer_offered, p.product_preferred_supplier_id,
       s.supplier_name, s.supplier_is_active,
       CAST(p.first_inserted_at AS DATE) AS start_date, CAST(p.last_updated_at AS DATE) AS last_update_date
FROM p LEFT JOIN s ON s.supplier_id = p.product_preferred_supplier_id
