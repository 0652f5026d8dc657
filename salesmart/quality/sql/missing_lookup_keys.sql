WITH misses AS (
    SELECT 'customer' AS lookup, customer_id AS lookup_key, 'UNLISTED' AS cause, *
    FROM order_enriched
    WHERE customer_lookup_status = 'MISSING'
    UNION ALL
    SELECT 'product', product_id,
        if(product_id IN (SELECT product_id FROM products_enriched), 'NO_CATEGORY', 'UNLISTED'), *
    FROM order_enriched
    WHERE product_lookup_status = 'MISSING'
)
SELECT
    lookup, lookup_key, cause,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(profit)::DECIMAL(28, 2) AS total_profit,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM misses
GROUP BY ALL
