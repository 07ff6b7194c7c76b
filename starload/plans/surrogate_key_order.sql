-- Dense surrogate keys in order of first batch, then customer id.
WITH f AS (SELECT customer_id, min(batch_id) AS first_batch_id FROM ecom_customer WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, first_batch_id,
       row_number() OVER (ORDER BY first_batch_id, customer_id) AS surrogate_key
FROM f
