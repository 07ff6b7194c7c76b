-- uses: customer_dimension_rows
-- Current web orders placed after the customer's deactivation date.
WITH o AS (SELECT * FROM order1 WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_shipping_address_id DESC NULLS LAST, order_special_instructions DESC NULLS LAST, order_shipping_cost DESC NULLS LAST, order_execution_time DESC NULLS LAST, order_cancelled DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1)
SELECT o.order_id, d.customer_key, CAST(o.order_execution_time AS DATE) AS order_date, d.deactivation_date,
       coalesce(o.order_cancelled, false) AS cancelled
FROM o JOIN customer_dimension_rows d ON d.customer_key = o.customer_id
WHERE d.is_active = false AND CAST(o.order_execution_time AS DATE) > d.deactivation_date
