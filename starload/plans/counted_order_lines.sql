-- Current lines of counted web orders: current, not cancelled, dated orders.
WITH o AS (SELECT * FROM order1 WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_shipping_address_id DESC NULLS LAST, order_special_instructions DESC NULLS LAST, order_shipping_cost DESC NULLS LAST, order_execution_time DESC NULLS LAST, order_cancelled DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1),
l AS (SELECT * FROM order_line_item WHERE order_line_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, order_id DESC NULLS LAST, order_line_item_product_id DESC NULLS LAST, order_line_item_quantity DESC NULLS LAST, order_line_item_unit_price DESC NULLS LAST, order_line_item_total_price DESC NULLS LAST, order_line_comments DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1)
SELECT l.* FROM l JOIN o ON o.order_id = l.order_id
WHERE NOT coalesce(o.order_cancelled, false) AND o.order_execution_time IS NOT NULL
