SELECT
    order_year, product_category, customer_id, customer_name,
    sum(total_profit)::DECIMAL(28, 2) AS total_profit
FROM profit_aggregate
GROUP BY ALL
