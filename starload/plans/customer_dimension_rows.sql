-- uses: customer_change_flags
-- The Type 1 customer dimension after folding every batch in order: patches keep old values on NULL,
-- address parts default to 'N/A' on insert, and activation dates follow the flips of is_active.
WITH folded AS (
    SELECT customer_key, min(first_batch_id) AS first_batch_id,
       arg_max({'v': name}, batch_id) FILTER (WHERE name IS NOT NULL).v AS name,
       arg_max({'v': user_id}, batch_id) FILTER (WHERE user_id IS NOT NULL).v AS user_id,
       arg_max({'v': password}, batch_id) FILTER (WHERE password IS NOT NULL).v AS password,
       arg_max({'v': email}, batch_id) FILTER (WHERE email IS NOT NULL).v AS email,
       arg_max({'v': referral_type}, batch_id) FILTER (WHERE referral_type IS NOT NULL).v AS referral_type,
       arg_max({'v': sex}, batch_id) FILTER (WHERE sex IS NOT NULL).v AS sex,
       arg_max({'v': date_of_birth}, batch_id) FILTER (WHERE date_of_birth IS NOT NULL).v AS date_of_birth,
       arg_max({'v': loyalty_number}, batch_id) FILTER (WHERE loyalty_number IS NOT NULL).v AS loyalty_number,
       arg_max({'v': credit_card_number}, batch_id) FILTER (WHERE credit_card_number IS NOT NULL).v AS credit_card_number,
       arg_max({'v': is_preferred}, batch_id) FILTER (WHERE is_preferred IS NOT NULL).v AS is_preferred,
       arg_max({'v': is_active}, batch_id) FILTER (WHERE is_active IS NOT NULL).v AS is_active,
       arg_max({'v': billing_name}, batch_id) FILTER (WHERE billing_name IS NOT NULL).v AS billing_name,
       arg_max({'v': billing_street_number}, batch_id) FILTER (WHERE billing_street_number IS NOT NULL).v AS billing_street_number,
       arg_max({'v': billing_city}, batch_id) FILTER (WHERE billing_city IS NOT NULL).v AS billing_city,
       arg_max({'v': billing_state}, batch_id) FILTER (WHERE billing_state IS NOT NULL).v AS billing_state,
       arg_max({'v': billing_zip}, batch_id) FILTER (WHERE billing_zip IS NOT NULL).v AS billing_zip,
       arg_max({'v': shipping_name}, batch_id) FILTER (WHERE shipping_name IS NOT NULL).v AS shipping_name,
       arg_max({'v': shipping_street_number}, batch_id) FILTER (WHERE shipping_street_number IS NOT NULL).v AS shipping_street_number,
       arg_max({'v': shipping_city}, batch_id) FILTER (WHERE shipping_city IS NOT NULL).v AS shipping_city,
       arg_max({'v': shipping_state}, batch_id) FILTER (WHERE shipping_state IS NOT NULL).v AS shipping_state,
       arg_max({'v': shipping_zip}, batch_id) FILTER (WHERE shipping_zip IS NOT NULL).v AS shipping_zip,
       arg_max({'v': CASE WHEN is_insert THEN CAST(inserted_at AS DATE) ELSE CAST(updated_at AS DATE) END}, batch_id) FILTER (WHERE is_insert OR reactivated).v AS activation_date,
       arg_max({'v': CASE WHEN deactivated THEN CAST(updated_at AS DATE) ELSE DATE '2099-12-31' END}, batch_id) FILTER (WHERE is_insert OR reactivated OR deactivated).v AS deactivation_date,
       max(CASE WHEN is_insert THEN CAST(inserted_at AS DATE) END) AS start_date,
       arg_max(CAST(last_change_at AS DATE), batch_id) FILTER (WHERE last_change_at IS NOT NULL) AS last_update_date
    FROM customer_change_flags GROUP BY customer_key
)
SELECT row_number() OVER (ORDER BY first_batch_id, customer_key) AS surrogate_key,
       DATE '2020-10-10' AS effective_date, DATE '2099-12-31' AS expiration_date, true AS is_current_row,
       customer_key, name, user_id, password, email, referral_type, sex, date_of_birth, 'N/A' AS age_cohort,
       loyalty_number, credit_card_number, is_preferred, is_active, activation_date, deactivation_date,
       start_date, last_update_date,
       billing_name, billing_street_number, billing_city, billing_state, billing_zip, shipping_name, shipping_street_number, shipping_city, shipping_state, shipping_zip
FROM folded
