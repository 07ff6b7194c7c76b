-- uses: customer_change_flags
-- Every deactivation and reactivation the customer load applies, with its date.
SELECT customer_key, batch_id, CASE WHEN deactivated THEN 'deactivated' ELSE 'reactivated' END AS transition,
       CAST(updated_at AS DATE) AS event_date
FROM customer_change_flags WHERE deactivated OR reactivated
