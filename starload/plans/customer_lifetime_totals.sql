-- uses: counted_sales
-- Every customer's purchases across the web shop and the stores.
WITH per AS (
    SELECT customer_key,
           count(DISTINCT order_id) FILTER (WHERE channel = 'online') AS online_orders,
           sum(signed_amount) FILTER (WHERE channel = 'online') AS online_amount,
           count(*) FILTER (WHERE channel = 'store') AS store_sales,
           sum(signed_amount) FILTER (WHERE channel = 'store') AS store_amount,
           min(make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100)) AS first_sale_date,
           max(make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100)) AS last_sale_date
    FROM counted_sales WHERE customer_key <> -1 GROUP BY customer_key
),
keys AS (SELECT DISTINCT customer_id AS customer_key FROM ecom_customer WHERE customer_id IS NOT NULL)
SELECT k.customer_key,
       coalesce(online_orders, 0) AS online_orders,
       CAST(coalesce(online_amount, 0) AS DECIMAL(18, 2)) AS online_amount,
       coalesce(store_sales, 0) AS store_sales,
       CAST(coalesce(store_amount, 0) AS DECIMAL(18, 2)) AS store_amount,
       CAST(coalesce(online_amount, 0) + coalesce(store_amount, 0) AS DECIMAL(18, 2)) AS total_amount,
       first_sale_date, last_sale_date
FROM keys k LEFT JOIN per USING (customer_key)
