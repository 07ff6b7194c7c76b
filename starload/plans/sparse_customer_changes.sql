-- uses: address_role_pivot
-- One sparse change row per (batch, customer) from the customer feed and the pivoted addresses.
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
)
SELECT coalesce(c.batch_id, p.batch_id) AS batch_id, coalesce(c.customer_key, p.customer_id) AS customer_key,
       c.name, c.user_id, c.password, c.email, c.referral_type, c.sex, c.date_of_birth, c.loyalty_number, c.credit_card_number, c.is_preferred, c.is_active, c.inserted_at, c.updated_at,
       p.billing_name, p.billing_street_number, p.billing_city, p.billing_state, p.billing_zip, p.shipping_name, p.shipping_street_number, p.shipping_city, p.shipping_state, p.shipping_zip,
       greatest(c.updated_at, p.billing_updated_at, p.shipping_updated_at) AS last_change_at
FROM c FULL OUTER JOIN address_role_pivot p ON p.batch_id = c.batch_id AND p.customer_id = c.customer_key
