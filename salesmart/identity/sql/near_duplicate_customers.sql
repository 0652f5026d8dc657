WITH named AS (
    SELECT customer_id, postal_code, lower(customer_name) AS name
    FROM customers_enriched
    WHERE customer_id <> '' AND postal_code <> '' AND customer_name <> 'Unknown'
)
SELECT
    a.customer_id AS customer_id_a,
    b.customer_id AS customer_id_b,
    postal_code,
    levenshtein(a.name, b.name)::INTEGER AS name_distance
FROM named a
JOIN named b USING (postal_code)
WHERE a.customer_id < b.customer_id AND name_distance <= 2
