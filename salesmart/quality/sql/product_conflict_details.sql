WITH attributes AS (
    SELECT
        product_id, ingested_at,
        unnest(['product_name', 'category', 'sub_category']) AS attribute,
        unnest([product_name, category, sub_category]) AS attribute_value
    FROM product_records
    WHERE product_id <> ''
)
SELECT
    product_id, attribute, attribute_value,
    count(*) AS record_count,
    max(ingested_at) AS last_ingested_at,
    attribute_value = min(attribute_value) OVER (PARTITION BY product_id, attribute) AS is_chosen
FROM attributes
WHERE attribute_value IS NOT NULL
GROUP BY product_id, attribute, attribute_value
QUALIFY count(*) OVER (PARTITION BY product_id, attribute) > 1
