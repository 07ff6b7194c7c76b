-- uses: customer_dimension_rows, store_dimension_rows
-- Locations shared by stores and customers' addresses, with how many of each are there.
WITH places AS (
    SELECT 's' AS kind, city, state, zip_code AS zip FROM store_dimension_rows
    UNION ALL SELECT 'b', billing_city, billing_state, billing_zip FROM customer_dimension_rows
    UNION ALL SELECT 'h', shipping_city, shipping_state, shipping_zip FROM customer_dimension_rows
),
clean AS (
    SELECT kind, upper(regexp_replace(trim(city, E' \t\r\n'), '[ \t\r\n]+', ' ', 'g')) AS city, upper(trim(state, E' \t\r\n')) AS state,
           regexp_extract(trim(zip, E' \t\r\n'), '^[0-9]+') AS digits
    FROM places
)
SELECT city, state, CASE WHEN coalesce(digits, '') = '' THEN 'UNKNOWN' WHEN length(digits) < 5 THEN lpad(digits, 5, '0') ELSE digits END AS zip,
       count(*) FILTER (WHERE kind = 's') AS stores, count(*) FILTER (WHERE kind = 'b') AS billing_customers,
       count(*) FILTER (WHERE kind = 'h') AS shipping_customers
FROM clean WHERE city NOT IN ('', 'N/A') AND state NOT IN ('', 'N/A') GROUP BY 1, 2, 3
