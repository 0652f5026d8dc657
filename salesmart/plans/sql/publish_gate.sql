WITH outcomes AS (
    SELECT 'consolidated' AS candidate, NULL::VARCHAR AS failed_check
    UNION ALL
    SELECT 'raw_customers', CASE
        WHEN count(customer_id) < count(*) THEN 'NULL_CUSTOMER_KEY'
        WHEN count(DISTINCT customer_id) < count(*) THEN 'DUPLICATE_CUSTOMER_KEY'
    END
    FROM customer_records_cleaned
    UNION ALL
    SELECT 'raw_products', CASE
        WHEN count(product_id) < count(*) THEN 'NULL_PRODUCT_KEY'
        WHEN count(DISTINCT product_id) < count(*) THEN 'DUPLICATE_PRODUCT_KEY'
    END
    FROM product_records
)
SELECT *,
    failed_check IS NULL AS published,
    if(published, (SELECT count(*) FROM orders_clean), 0) AS published_rows
FROM outcomes
