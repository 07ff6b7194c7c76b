-- uses: sales_fact_rows
-- Fact rows that count as sales, with signed quantity and amount and their month.
SELECT *,
       CASE WHEN transaction_type = 'RETURN' THEN -quantity ELSE quantity END AS signed_quantity,
       CAST(CASE WHEN transaction_type = 'RETURN' THEN -amount ELSE amount END AS DECIMAL(18, 2)) AS signed_amount,
       printf('%04d-%02d', date_key // 10000, (date_key // 100) % 100) AS sales_month
FROM sales_fact_rows
WHERE NOT is_cancelled AND date_key IS NOT NULL AND transaction_type IN ('SALE', 'RETURN')
