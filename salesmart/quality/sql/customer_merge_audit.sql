WITH cells AS (
    SELECT
        customer_id, preference, attribute, value,
        coalesce(value <> '' AND (attribute, value) <> ('customer_name', 'Unknown'), false) AS usable
    FROM customer_records_ranked
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        customer_name, email, phone, address, segment, country, city, state, postal_code, region
    ))
)
SELECT
    customer_id, attribute,
    kept.value AS kept_value,
    min(other.value) AS other_value,
    count(DISTINCT other.value) AS other_value_count,
    if(kept.usable, 'OVERRULED', 'LOST') AS kind
FROM cells kept
JOIN cells other USING (customer_id, attribute)
WHERE kept.preference = 1 AND other.usable AND other.value IS DISTINCT FROM kept.value
GROUP BY ALL
