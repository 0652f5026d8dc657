WITH files AS (
    SELECT 'customers' AS source, file_name, landed_at, content FROM customer_workbooks
    UNION ALL SELECT 'products', file_name, landed_at, encode(content) FROM product_files
    UNION ALL SELECT 'orders', file_name, landed_at, encode(content) FROM order_files
)
SELECT
    source, file_name, landed_at,
    first(file_name) OVER arrivals AS first_file_name,
    first(landed_at) OVER arrivals AS first_landed_at
FROM files
WINDOW arrivals AS (PARTITION BY source, content ORDER BY landed_at, file_name)
QUALIFY file_name <> first_file_name
