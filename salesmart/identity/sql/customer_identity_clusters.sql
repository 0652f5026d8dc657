WITH RECURSIVE records AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customer_records_cleaned
    WHERE customer_id <> ''
), contacts AS (
    SELECT customer_id, email AS contact FROM records WHERE email_quality_flag = 'VALID'
    UNION
    SELECT customer_id, digits FROM records
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM contacts a
    JOIN contacts b USING (contact)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM records
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS identity_id, count(*) AS identity_size
FROM reach
GROUP BY customer_id
