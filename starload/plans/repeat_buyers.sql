-- Web customers with uncancelled orders in at least two months.
WITH o AS (
    SELECT * FROM order1 WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_shipping_address_id DESC NULLS LAST, order_special_instructions DESC NULLS LAST, order_shipping_cost DESC NULLS LAST, order_execution_time DESC NULLS LAST, order_cancelled DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1
)
SELECT customer_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT strftime(order_execution_time, '%Y-%m')) AS active_months,
       min(CAST(order_execution_time AS DATE)) AS first_order_date,
       max(CAST(order_execution_time AS DATE)) AS last_order_date
FROM o
WHERE customer_id IS NOT NULL AND order_execution_time IS NOT NULL AND NOT coalesce(order_cancelled, false)
GROUP BY customer_id
HAVING count(DISTINCT strftime(order_execution_time, '%Y-%m')) >= 2
