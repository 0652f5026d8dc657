SELECT
    order_year,
    coalesce(country, 'Unknown') AS country,
    coalesce(region, 'Unknown') AS region,
    coalesce(state, 'Unknown') AS state,
    coalesce(segment, 'Unknown') AS segment,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    sum(price)::DECIMAL(28, 2) AS total_price,
    sum(profit)::DECIMAL(28, 2) AS total_profit,
    sum(profit)::DOUBLE / nullif(sum(price), 0) AS margin
FROM orders_clean
LEFT JOIN customers_enriched USING (customer_id)
GROUP BY ALL
