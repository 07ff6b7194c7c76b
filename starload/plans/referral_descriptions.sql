-- Each distinct raw referral code and its description.
SELECT DISTINCT
    customer_referral_type,
    CASE
        WHEN customer_referral_type IS NULL THEN NULL
        WHEN upper(regexp_replace(customer_referral_type, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = 'OA' THEN 'Online Advertising'
        WHEN upper(regexp_replace(customer_referral_type, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = 'AM' THEN 'Affiliate Marketing'
        WHEN upper(regexp_replace(customer_referral_type, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) = '' THEN 'None'
        ELSE 'Unknown'
    END AS referral_type
FROM ecom_customer
