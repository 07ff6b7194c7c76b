-- uses: counted_sales
-- Net sales per calendar month and channel.
SELECT sales_month, channel, count(*) AS lines, CAST(sum(signed_quantity) AS BIGINT) AS net_quantity,
       CAST(sum(signed_amount) AS DECIMAL(18, 2)) AS net_amount
FROM counted_sales GROUP BY sales_month, channel
