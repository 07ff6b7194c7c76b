-- Touched (batch, key) pairs whose key had a customer row in an earlier batch.
WITH touched AS (
    SELECT batch_id, customer_id FROM ecom_customer WHERE customer_id IS NOT NULL
    UNION
    SELECT batch_id, customer_id FROM customer_address WHERE customer_id IS NOT NULL
),
first AS (SELECT customer_id, min(batch_id) AS first_batch FROM ecom_customer GROUP BY customer_id)
SELECT t.batch_id, t.customer_id FROM touched t JOIN first f USING (customer_id) WHERE f.first_batch < t.batch_id
