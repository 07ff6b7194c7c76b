-- uses: counted_sales
-- Web net sales per month and the state the order ships to.
WITH o AS (SELECT * FROM order1 WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_shipping_address_id DESC NULLS LAST, order_special_instructions DESC NULLS LAST, order_shipping_cost DESC NULLS LAST, order_execution_time DESC NULLS LAST, order_cancelled DESC NULLS LAST, order_line_item_inserted_at DESC NULLS LAST) = 1),
a AS (SELECT * FROM customer_address WHERE customer_address_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_address_id ORDER BY batch_id DESC, customer_address_updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, customer_address DESC NULLS LAST, customer_address_type DESC NULLS LAST, customer_address_inserted_at DESC NULLS LAST) = 1),
st AS (
    SELECT customer_address_id,
           CASE WHEN coalesce(regexp_matches(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z'), false)
                THEN regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 4) END AS state
    FROM a
)
SELECT c.sales_month, coalesce(st.state, 'UNKNOWN') AS ship_state, count(DISTINCT c.order_id) AS orders,
       CAST(sum(c.signed_amount) AS DECIMAL(18, 2)) AS net_amount
FROM counted_sales c
LEFT JOIN o ON o.order_id = c.order_id
LEFT JOIN st ON st.customer_address_id = o.order_shipping_address_id
WHERE c.channel = 'online'
GROUP BY 1, 2
