-- What each batch changed in the monthly sales per channel: the report after it minus the report before it.
WITH batches AS (
    SELECT unnest(range(1, 1 + greatest((SELECT max(batch_id) FROM order1), (SELECT max(batch_id) FROM order_line_item),
                                        (SELECT max(batch_id) FROM store_sales)))) AS b
),
o AS (
    SELECT b, order_id, order_execution_time, order_cancelled FROM batches JOIN order1 ON batch_id <= b WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b, order_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_execution_time DESC NULLS LAST, order_cancelled DESC NULLS LAST) = 1
),
l AS (
    SELECT b, order_id, order_line_item_quantity AS q, order_line_item_unit_price AS p FROM batches JOIN order_line_item ON batch_id <= b
    WHERE order_line_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b, order_line_item_id ORDER BY batch_id DESC, order_line_item_updated_at DESC NULLS LAST,
        order_id DESC NULLS LAST, order_line_item_product_id DESC NULLS LAST, q DESC NULLS LAST, p DESC NULLS LAST) = 1
),
s AS (
    SELECT b, store_sales_quantity AS q, store_sales_unit_price AS p, upper(trim(store_sales_transaction_type)) AS t, store_sales_transaction_date AS d
    FROM batches JOIN store_sales ON batch_id <= b WHERE store_sales_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b, store_sales_id ORDER BY batch_id DESC, store_sales_updated_at DESC NULLS LAST,
        store_sales_store_id DESC NULLS LAST, store_sales_product_id DESC NULLS LAST, q DESC NULLS LAST, p DESC NULLS LAST,
        store_sales_transaction_type DESC NULLS LAST, d DESC NULLS LAST, store_sales_loyalty_number DESC NULLS LAST) = 1
),
counted AS (
    SELECT b, 'online' AS channel, CAST(order_execution_time AS DATE) AS d, q, p, 1 AS sign FROM l JOIN o USING (b, order_id)
    WHERE order_execution_time IS NOT NULL AND NOT coalesce(order_cancelled, false)
    UNION ALL SELECT b, 'store', d, q, p, CASE t WHEN 'RETURN' THEN -1 ELSE 1 END FROM s WHERE t IN ('SALE', 'RETURN') AND d IS NOT NULL
),
reports AS (
    SELECT b, strftime(d, '%Y-%m') AS sales_month, channel, count(*) AS lines, coalesce(sum(sign * q), 0) AS quantity,
           coalesce(sum(sign * CAST(round(CAST(q AS DECIMAL(18, 0)) * CAST(p AS DECIMAL(18, 8)), 2) AS DECIMAL(18, 2))), 0) AS amount
    FROM counted GROUP BY ALL
)
SELECT coalesce(n.b, a.b + 1) AS batch_id, coalesce(n.sales_month, a.sales_month) AS sales_month, coalesce(n.channel, a.channel) AS channel,
       coalesce(n.lines, 0) - coalesce(a.lines, 0) AS lines_change, coalesce(n.quantity, 0) - coalesce(a.quantity, 0) AS quantity_change,
       coalesce(n.amount, 0) - coalesce(a.amount, 0) AS amount_change,
       coalesce(n.sales_month, a.sales_month) < strftime(DATE '2024-03-01' + CAST(coalesce(n.b, a.b + 1) - 1 AS INTEGER), '%Y-%m') AS is_closed_month
FROM reports n FULL JOIN reports a ON n.b = a.b + 1 AND n.sales_month = a.sales_month AND n.channel = a.channel
WHERE coalesce(n.b, a.b + 1) IN (SELECT b FROM batches) AND (lines_change <> 0 OR quantity_change <> 0 OR amount_change <> 0)
