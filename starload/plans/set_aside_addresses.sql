-- Address rows the customer load sets aside, each with the first reason that applies.
WITH first AS (SELECT customer_id, min(batch_id) AS first_batch FROM ecom_customer WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT a.*,
       CASE WHEN a.customer_address_type IS NULL OR a.customer_address_type NOT IN ('B', 'S') THEN 'untyped'
            WHEN a.customer_id IS NULL THEN 'keyless'
            WHEN NOT coalesce(regexp_matches(a.customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z'), false) THEN 'malformed'
            ELSE 'orphan' END AS reason
FROM customer_address a LEFT JOIN first f USING (customer_id)
WHERE a.customer_address_type IS NULL OR a.customer_address_type NOT IN ('B', 'S') OR a.customer_id IS NULL
   OR NOT coalesce(regexp_matches(a.customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z'), false)
   OR f.first_batch IS NULL OR f.first_batch > a.batch_id
