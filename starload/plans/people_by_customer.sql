-- uses: customer_dimension_rows
-- The person behind each customer account: links by email, card digits, or name with date of birth, followed to their end.
WITH RECURSIVE c AS (
    SELECT customer_key, nullif(trim(lower(email), E' \t\r\n'), '') AS email, nullif(regexp_replace(credit_card_number, '[^0-9]', '', 'g'), '') AS card,
           nullif(trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')), '') || '|' || CAST(date_of_birth AS VARCHAR) AS born
    FROM customer_dimension_rows
),
links AS (
    SELECT a.customer_key AS a, b.customer_key AS b FROM c a JOIN c b ON a.email = b.email
    UNION SELECT a.customer_key, b.customer_key FROM c a JOIN c b ON a.card = b.card
    UNION SELECT a.customer_key, b.customer_key FROM c a JOIN c b ON a.born = b.born
),
reached AS (
    SELECT customer_key AS a, customer_key AS b FROM c
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
),
people AS (SELECT a AS customer_key, min(b) AS person_key FROM reached GROUP BY a)
SELECT customer_key, person_key, count(*) OVER (PARTITION BY person_key) AS accounts FROM people
