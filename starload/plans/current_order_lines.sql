-- The last written row of each order line.
SELECT * FROM order_line_item WHERE order_line_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, order_id DESC NULLS LAST, order_line_item_product_id DESC NULLS LAST, order_line_item_quantity DESC NULLS LAST, order_line_item_unit_price DESC NULLS LAST, order_line_item_total_price DESC NULLS LAST, order_line_comments DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1
