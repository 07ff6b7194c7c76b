-- One billing and one shipping address per (batch, customer): the latest row of each role, if valid.
WITH chosen AS (
    SELECT * FROM customer_address
    WHERE customer_id IS NOT NULL AND customer_address_type IN ('B', 'S')
    QUALIFY row_number() OVER (PARTITION BY batch_id, customer_id, customer_address_type ORDER BY customer_address_updated_at DESC NULLS LAST, customer_address_id DESC NULLS LAST, customer_address DESC NULLS LAST, customer_address_inserted_at DESC NULLS LAST) = 1
),
billing AS (
    SELECT batch_id, customer_id,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 1) AS billing_name,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 2) AS billing_street_number,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 3) AS billing_city,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 4) AS billing_state,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 5) AS billing_zip,
           customer_address_updated_at AS billing_updated_at
    FROM chosen WHERE customer_address_type = 'B' AND coalesce(regexp_matches(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z'), false)
),
shipping AS (
    SELECT batch_id, customer_id,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 1) AS shipping_name,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 2) AS shipping_street_number,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 3) AS shipping_city,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 4) AS shipping_state,
           regexp_extract(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z', 5) AS shipping_zip,
           customer_address_updated_at AS shipping_updated_at
    FROM chosen WHERE customer_address_type = 'S' AND coalesce(regexp_matches(customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z'), false)
)
SELECT coalesce(b.batch_id, s.batch_id) AS batch_id, coalesce(b.customer_id, s.customer_id) AS customer_id,
       billing_name, billing_street_number, billing_city, billing_state, billing_zip, billing_updated_at,
       shipping_name, shipping_street_number, shipping_city, shipping_state, shipping_zip, shipping_updated_at
FROM billing b FULL OUTER JOIN shipping s ON b.batch_id = s.batch_id AND b.customer_id = s.customer_id
