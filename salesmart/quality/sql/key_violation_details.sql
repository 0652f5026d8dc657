WITH keys AS (
    SELECT 'customers_raw.customer_id' AS key_name, customer_id AS key_value
    FROM customer_records_cleaned
    UNION ALL SELECT 'products_raw.product_id', product_id FROM product_records
    UNION ALL SELECT 'orders_raw.row_id', row_id::VARCHAR FROM orders_raw
)
SELECT
    key_name, key_value,
    count(*) AS row_count,
    if(key_value IS NULL, 'NULL_KEY', 'DUPLICATE_KEY') AS fault
FROM keys
GROUP BY key_name, key_value
HAVING key_value IS NULL OR count(*) > 1
