-- uses: address_role_pivot
-- Per (customer, batch) from its first batch on: the sparse change, insert defaults and activation flips.
WITH c AS (
    SELECT batch_id, customer_id AS customer_key,
           customer_name AS name,
           customer_user_id AS user_id,
           customer_password AS password,
           customer_email AS email,
           CASE WHEN customer_referral_type IS NULL THEN NULL WHEN upper(regexp_replace(customer_referral_type, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = 'OA' THEN 'Online Advertising' WHEN upper(regexp_replace(customer_referral_type, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = 'AM' THEN 'Affiliate Marketing' WHEN upper(regexp_replace(customer_referral_type, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = '' THEN 'None' ELSE 'Unknown' END AS referral_type,
           customer_sex AS sex,
           customer_date_of_birth AS date_of_birth,
           customer_loyalty_number AS loyalty_number,
           customer_credit_card_number AS credit_card_number,
           customer_is_preferred AS is_preferred,
           customer_is_active AS is_active,
           customer_inserted_at AS inserted_at, customer_updated_at AS updated_at
    FROM ecom_customer WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, customer_id ORDER BY customer_updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, customer_user_id DESC NULLS LAST, customer_password DESC NULLS LAST, customer_email DESC NULLS LAST, customer_referral_type DESC NULLS LAST, customer_sex DESC NULLS LAST, customer_date_of_birth DESC NULLS LAST, customer_loyalty_number DESC NULLS LAST, customer_credit_card_number DESC NULLS LAST, customer_is_preferred DESC NULLS LAST, customer_is_active DESC NULLS LAST, customer_inserted_at DESC NULLS LAST) = 1
),
ch AS (
    SELECT coalesce(c.batch_id, p.batch_id) AS batch_id, coalesce(c.customer_key, p.customer_id) AS customer_key,
           c.* EXCLUDE (batch_id, customer_key), p.* EXCLUDE (batch_id, customer_id),
           greatest(c.updated_at, p.billing_updated_at, p.shipping_updated_at) AS last_change_at
    FROM c FULL OUTER JOIN address_role_pivot p ON p.batch_id = c.batch_id AND p.customer_id = c.customer_key
),
first AS (SELECT customer_id AS customer_key, min(batch_id) AS first_batch_id FROM ecom_customer WHERE customer_id IS NOT NULL GROUP BY 1),
x AS (
    SELECT ch.* EXCLUDE (billing_name, billing_street_number, billing_city, billing_state, billing_zip, shipping_name, shipping_street_number, shipping_city, shipping_state, shipping_zip), f.first_batch_id, ch.batch_id = f.first_batch_id AS is_insert,
           CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(billing_name, 'N/A') ELSE billing_name END AS billing_name, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(billing_street_number, 'N/A') ELSE billing_street_number END AS billing_street_number, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(billing_city, 'N/A') ELSE billing_city END AS billing_city, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(billing_state, 'N/A') ELSE billing_state END AS billing_state, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(billing_zip, 'N/A') ELSE billing_zip END AS billing_zip, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(shipping_name, 'N/A') ELSE shipping_name END AS shipping_name, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(shipping_street_number, 'N/A') ELSE shipping_street_number END AS shipping_street_number, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(shipping_city, 'N/A') ELSE shipping_city END AS shipping_city, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(shipping_state, 'N/A') ELSE shipping_state END AS shipping_state, CASE WHEN ch.batch_id = f.first_batch_id THEN coalesce(shipping_zip, 'N/A') ELSE shipping_zip END AS shipping_zip
    FROM ch JOIN first f USING (customer_key) WHERE ch.batch_id >= f.first_batch_id
),
t AS (
    SELECT *,
           last_value(is_active IGNORE NULLS) OVER (PARTITION BY customer_key ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_active
    FROM x
),
f AS (
    SELECT *, NOT is_insert AND prior_active = false AND is_active = true AS reactivated,
              NOT is_insert AND prior_active = true AND is_active = false AS deactivated
    FROM t
)
SELECT * FROM f
