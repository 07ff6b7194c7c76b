-- The last written row of each customer.
SELECT * FROM ecom_customer WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, customer_updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, customer_user_id DESC NULLS LAST, customer_password DESC NULLS LAST, customer_email DESC NULLS LAST, customer_referral_type DESC NULLS LAST, customer_sex DESC NULLS LAST, customer_date_of_birth DESC NULLS LAST, customer_loyalty_number DESC NULLS LAST, customer_credit_card_number DESC NULLS LAST, customer_is_preferred DESC NULLS LAST, customer_is_active DESC NULLS LAST, customer_inserted_at DESC NULLS LAST) = 1
