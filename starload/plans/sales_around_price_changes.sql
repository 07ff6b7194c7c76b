-- uses: sales_fact_rows, product_cost_changes, sale_calendar
-- Sales of each product in the 28 days before and the 28 days from every change of its cost.
WITH c AS (
    SELECT product_id, batch_id, old_cost, new_cost, DATE '2024-03-01' + CAST(batch_id - 1 AS INTEGER) AS day FROM product_cost_changes
),
f AS (
    SELECT product_key, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d,
           CASE transaction_type WHEN 'RETURN' THEN -1 ELSE 1 END AS sign, quantity, amount
    FROM sales_fact_rows WHERE NOT is_cancelled AND date_key IS NOT NULL AND transaction_type IN ('SALE', 'RETURN')
),
w AS (
    SELECT c.*,
           (SELECT count(*) FROM sale_calendar WHERE calendar_date BETWEEN c.day - 28 AND c.day - 1) AS days_before,
           (SELECT count(*) FROM sale_calendar WHERE calendar_date BETWEEN c.day AND c.day + 27) AS days_after,
           coalesce(sum(sign * quantity) FILTER (WHERE d < c.day), 0) AS units_before,
           coalesce(sum(sign * quantity) FILTER (WHERE d >= c.day), 0) AS units_after,
           coalesce(sum(sign * amount) FILTER (WHERE d < c.day), 0) AS amount_before,
           coalesce(sum(sign * amount) FILTER (WHERE d >= c.day), 0) AS amount_after
    FROM c LEFT JOIN f ON f.product_key = c.product_id AND f.d BETWEEN c.day - 28 AND c.day + 27 GROUP BY ALL
)
SELECT product_id, batch_id, old_cost, new_cost, days_before, days_after, units_before, units_after, amount_before, amount_after,
       CASE WHEN days_before > 0 AND days_after > 0 AND units_before <> 0
            THEN (units_after::DOUBLE / days_after) / (units_before::DOUBLE / days_before) - 1 END AS units_change
FROM w
