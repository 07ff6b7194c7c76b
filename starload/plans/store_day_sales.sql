-- uses: counted_sales
-- Each store's net sales per day, returns netted out.
SELECT store_key,
       make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS sale_date,
       count(*) AS lines, count(*) FILTER (WHERE transaction_type = 'RETURN') AS returns,
       CAST(sum(signed_quantity) AS BIGINT) AS net_quantity, CAST(sum(signed_amount) AS DECIMAL(18, 2)) AS net_amount
FROM counted_sales WHERE channel = 'store'
GROUP BY 1, 2
