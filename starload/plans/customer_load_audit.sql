-- uses: address_role_pivot
-- Per batch of the customer load: rows staged, new and updated keys, quarantined addresses, dimension size.
WITH top AS (SELECT max(batch_id) AS m FROM (SELECT batch_id FROM ecom_customer UNION ALL SELECT batch_id FROM customer_address)),
batches AS (SELECT CAST(unnest(range(1, (SELECT m FROM top) + 1)) AS BIGINT) AS batch_id),
first AS (SELECT customer_id, min(batch_id) AS first_batch FROM ecom_customer WHERE customer_id IS NOT NULL GROUP BY 1),
touched AS (
    SELECT batch_id, customer_id FROM ecom_customer WHERE customer_id IS NOT NULL
    UNION SELECT batch_id, customer_id FROM customer_address WHERE customer_id IS NOT NULL
),
assembled AS (
    SELECT DISTINCT batch_id, customer_id FROM ecom_customer WHERE customer_id IS NOT NULL
    UNION SELECT batch_id, customer_id FROM address_role_pivot
),
upd AS (
    SELECT t.batch_id, count(*) AS n FROM touched t JOIN first f USING (customer_id)
    WHERE f.first_batch < t.batch_id AND (t.batch_id, t.customer_id) IN (SELECT (batch_id, customer_id) FROM assembled)
    GROUP BY 1
),
bad AS (
    SELECT a.batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM customer_address WHERE customer_address_type IN ('B', 'S')) a
    LEFT JOIN first f USING (customer_id)
    WHERE a.customer_id IS NULL OR NOT coalesce(regexp_matches(a.customer_address, '\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z'), false)
       OR f.first_batch IS NULL OR f.first_batch > a.batch_id
    GROUP BY 1
),
per AS (
    SELECT b.batch_id,
           (SELECT count(*) FROM ecom_customer c WHERE c.batch_id = b.batch_id) AS customer_rows,
           (SELECT count(*) FROM customer_address a WHERE a.batch_id = b.batch_id) AS address_rows,
           (SELECT count(*) FROM first f WHERE f.first_batch = b.batch_id) AS new_keys,
           coalesce((SELECT n FROM upd WHERE upd.batch_id = b.batch_id), 0) AS updated_keys,
           coalesce((SELECT n FROM bad WHERE bad.batch_id = b.batch_id), 0) AS quarantined_addresses
    FROM batches b
)
SELECT *, CAST(sum(new_keys) OVER (ORDER BY batch_id) AS BIGINT) AS dimension_rows FROM per
