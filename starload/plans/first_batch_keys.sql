-- Each customer key in the batch of its first customer row.
SELECT min(batch_id) AS batch_id, customer_id
FROM ecom_customer WHERE customer_id IS NOT NULL
GROUP BY customer_id
