WITH factors AS (
    SELECT
        profit,
        (SELECT greatest(count(*), 1) FROM customer_records_cleaned c
         WHERE c.customer_id = o.customer_id) AS customers,
        (SELECT greatest(count(*), 1) FROM product_records p
         WHERE p.product_id = o.product_id) AS products
    FROM orders_clean o
), per_lookup AS (
    SELECT
        profit,
        unnest(['customers', 'products', 'both']) AS lookup,
        unnest([customers, products, customers * products]) AS factor
    FROM factors
)
SELECT
    lookup,
    count(factor) AS line_count,
    coalesce(sum(profit), 0)::DECIMAL(28, 2) AS true_profit,
    count(*) FILTER (factor > 1) AS multiplied_lines,
    coalesce(max(factor), 0) AS max_factor,
    coalesce(sum(factor), 0)::BIGINT AS joined_rows,
    coalesce(sum(profit * factor), 0)::DECIMAL(28, 2) AS joined_profit
FROM (VALUES ('customers'), ('products'), ('both')) lookups (lookup)
LEFT JOIN per_lookup USING (lookup)
GROUP BY lookup
