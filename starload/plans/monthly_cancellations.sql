-- Share of current web orders cancelled, per month of execution.
WITH o AS (
    SELECT * FROM order1 WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_shipping_address_id DESC NULLS LAST, order_special_instructions DESC NULLS LAST, order_shipping_cost DESC NULLS LAST, order_execution_time DESC NULLS LAST, order_cancelled DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1
)
SELECT strftime(order_execution_time, '%Y-%m') AS order_month,
       count(*) AS orders,
       count(*) FILTER (WHERE order_cancelled) AS cancelled_orders,
       count(*) FILTER (WHERE order_cancelled) / count(*) AS cancel_rate
FROM o WHERE order_execution_time IS NOT NULL
GROUP BY 1
