-- Current order lines whose recorded total differs from quantity × unit price, or cannot be checked.
WITH l AS (
    SELECT * FROM order_line_item WHERE order_line_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, order_id DESC NULLS LAST, order_line_item_product_id DESC NULLS LAST, order_line_item_quantity DESC NULLS LAST, order_line_item_unit_price DESC NULLS LAST, order_line_item_total_price DESC NULLS LAST, order_line_comments DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1
),
c AS (
    SELECT order_line_item_id, order_id,
           round(CAST(order_line_item_quantity AS DECIMAL(38, 0)) * CAST(order_line_item_unit_price AS DECIMAL(30, 10)), 2) AS expected_total,
           round(CAST(order_line_item_total_price AS DECIMAL(30, 10)), 2) AS recorded_total,
           order_line_item_quantity IS NULL OR order_line_item_unit_price IS NULL OR order_line_item_total_price IS NULL AS has_null
    FROM l
)
SELECT order_line_item_id, order_id, expected_total, recorded_total,
       CASE WHEN has_null THEN 'null_value' ELSE 'mismatch' END AS reason
FROM c WHERE has_null OR recorded_total <> expected_total
