WITH names AS (
    SELECT unnest([
        'customers_raw.customer_id', 'products_raw.product_id', 'orders_raw.row_id',
        'orders_raw.order_id+product_id', 'customers_enriched.customer_id',
        'products_enriched.product_id'
    ]) AS key_name
), keys AS (
    SELECT 'customers_raw.customer_id' AS key_name, [customer_id] AS parts
    FROM customer_records_cleaned
    UNION ALL SELECT 'products_raw.product_id', [product_id] FROM product_records
    UNION ALL SELECT 'orders_raw.row_id', [row_id::VARCHAR] FROM orders_raw
    UNION ALL SELECT 'orders_raw.order_id+product_id', [order_id, product_id] FROM orders_checked
    UNION ALL SELECT 'customers_enriched.customer_id', [customer_id] FROM customers_enriched
    UNION ALL SELECT 'products_enriched.product_id', [product_id] FROM products_enriched
), counted AS (
    SELECT key_name, parts, list_count(parts) = len(parts) AS whole, count(*) AS n
    FROM keys
    GROUP BY ALL
)
SELECT
    key_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (whole AND n > 1) AS duplicate_keys,
    coalesce(sum(n) FILTER (whole AND n > 1), 0)::BIGINT AS duplicate_rows,
    CASE
        WHEN null_key_rows > 0 THEN 'NULL_KEY'
        WHEN duplicate_keys > 0 THEN 'DUPLICATE_KEY'
        ELSE 'PASSED'
    END AS outcome
FROM names
LEFT JOIN counted USING (key_name)
GROUP BY key_name
