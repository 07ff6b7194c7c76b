-- uses: customer_change_flags
-- Type 2 history: a new version whenever a batch changes a tracked attribute of the patched row.
WITH v AS (
    SELECT customer_key, batch_id,
           last_value(email IGNORE NULLS) OVER w AS email,
           last_value(is_active IGNORE NULLS) OVER w AS is_active,
           last_value(billing_city IGNORE NULLS) OVER w AS billing_city,
           last_value(billing_state IGNORE NULLS) OVER w AS billing_state,
           last_value(billing_zip IGNORE NULLS) OVER w AS billing_zip,
           last_value(shipping_city IGNORE NULLS) OVER w AS shipping_city,
           last_value(shipping_state IGNORE NULLS) OVER w AS shipping_state,
           last_value(shipping_zip IGNORE NULLS) OVER w AS shipping_zip
    FROM customer_change_flags
    WINDOW w AS (PARTITION BY customer_key ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
o AS (
    SELECT *, lag(batch_id) OVER k IS NULL OR lag(email) OVER k IS DISTINCT FROM email OR lag(is_active) OVER k IS DISTINCT FROM is_active OR lag(billing_city) OVER k IS DISTINCT FROM billing_city OR lag(billing_state) OVER k IS DISTINCT FROM billing_state OR lag(billing_zip) OVER k IS DISTINCT FROM billing_zip OR lag(shipping_city) OVER k IS DISTINCT FROM shipping_city OR lag(shipping_state) OVER k IS DISTINCT FROM shipping_state OR lag(shipping_zip) OVER k IS DISTINCT FROM shipping_zip AS opens
    FROM v WINDOW k AS (PARTITION BY customer_key ORDER BY batch_id)
),
opened AS (SELECT * EXCLUDE (opens) FROM o WHERE opens)
SELECT customer_key, CAST(row_number() OVER k AS INTEGER) AS version, batch_id AS valid_from_batch,
       lead(batch_id) OVER k AS valid_to_batch, lead(batch_id) OVER k IS NULL AS is_current_row,
       email, is_active, billing_city, billing_state, billing_zip, shipping_city, shipping_state, shipping_zip
FROM opened WINDOW k AS (PARTITION BY customer_key ORDER BY batch_id)
