-- Distinct customer keys touched per batch, and through which feed.
WITH c AS (SELECT DISTINCT batch_id, customer_id FROM ecom_customer WHERE customer_id IS NOT NULL),
     a AS (SELECT DISTINCT batch_id, customer_id FROM customer_address WHERE customer_id IS NOT NULL)
SELECT coalesce(c.batch_id, a.batch_id) AS batch_id,
       coalesce(c.customer_id, a.customer_id) AS customer_id,
       c.customer_id IS NOT NULL AS in_customer_feed,
       a.customer_id IS NOT NULL AS in_address_feed
FROM c FULL OUTER JOIN a ON c.batch_id = a.batch_id AND c.customer_id = a.customer_id
