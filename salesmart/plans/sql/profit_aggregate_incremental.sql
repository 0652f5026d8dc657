SELECT
    order_year,
    coalesce(category, 'Unknown') AS product_category,
    coalesce(sub_category, 'Unknown') AS product_sub_category,
    customer_id,
    coalesce(customer_name, 'Unknown') AS customer_name,
    sum(profit)::DECIMAL(18, 2) AS total_profit,
    count(*) AS order_line_count
FROM corrections_merge
LEFT JOIN customers_enriched USING (customer_id)
LEFT JOIN products_enriched USING (product_id)
GROUP BY ALL
