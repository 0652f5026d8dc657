SELECT
    product_id,
    CASE
        WHEN count(row_id) = 0 THEN 'UNSOLD'
        WHEN count(source_record_count) = 0 THEN 'UNLISTED'
        ELSE 'SOLD'
    END AS status,
    canonical_product_name, category,
    count(row_id) AS line_count,
    count(*) FILTER (profit < 0) AS loss_line_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_price,
    coalesce(sum(profit), 0)::DECIMAL(28, 2) AS total_profit,
    max(order_date) AS last_order_date
FROM products_enriched
FULL JOIN orders_clean USING (product_id)
GROUP BY product_id, canonical_product_name, category
