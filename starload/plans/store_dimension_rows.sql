-- The store dimension: stores folded over batches with their current, standardized location.
WITH s AS (
    SELECT store_id, min(batch_id) AS first_batch_id,
       arg_max({'v': store_name}, batch_id) FILTER (WHERE store_name IS NOT NULL).v AS store_name,
       arg_max({'v': store_manager_name}, batch_id) FILTER (WHERE store_manager_name IS NOT NULL).v AS store_manager_name,
       arg_max({'v': store_number_of_employees}, batch_id) FILTER (WHERE store_number_of_employees IS NOT NULL).v AS store_number_of_employees,
       arg_max({'v': store_opened_date}, batch_id) FILTER (WHERE store_opened_date IS NOT NULL).v AS store_opened_date,
       arg_max({'v': store_closed_date}, batch_id) FILTER (WHERE store_closed_date IS NOT NULL).v AS store_closed_date
    FROM (SELECT * FROM store WHERE store_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY batch_id, store_id ORDER BY store_updated_at DESC NULLS LAST, store_name DESC NULLS LAST, store_manager_name DESC NULLS LAST, store_number_of_employees DESC NULLS LAST, store_opened_date DESC NULLS LAST, store_closed_date DESC NULLS LAST, store_inserted_at DESC NULLS LAST) = 1) GROUP BY store_id
),
l AS (SELECT * FROM store_location WHERE store_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY batch_id DESC, store_updated_at DESC NULLS LAST, store_location_id DESC NULLS LAST, store_location_street_address DESC NULLS LAST, store_location_city DESC NULLS LAST, store_location_state DESC NULLS LAST, store_location_zip_code DESC NULLS LAST, store_location_sq_footage DESC NULLS LAST, store_inserted_at DESC NULLS LAST) = 1)
SELECT row_number() OVER (ORDER BY s.first_batch_id, s.store_id) AS store_surrogate_key, s.store_id,
       s.store_name, s.store_manager_name, s.store_number_of_employees, s.store_opened_date, s.store_closed_date,
       l.store_location_id, l.store_location_street_address AS street_address, trim(l.store_location_city) AS city,
       upper(trim(l.store_location_state)) AS state,
       CASE WHEN regexp_matches(l.store_location_zip_code, '^[0-9]{1,4}$') THEN lpad(l.store_location_zip_code, 5, '0') ELSE l.store_location_zip_code END AS zip_code,
       l.store_location_sq_footage AS sq_footage
FROM s LEFT JOIN l ON l.store_id = s.store_id
