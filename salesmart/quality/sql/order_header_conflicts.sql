SELECT
    order_id,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_date) AS order_date_count,
    count(DISTINCT ship_mode) AS ship_mode_count,
    sum(profit)::DECIMAL(28, 2) AS total_profit
FROM orders_clean
GROUP BY order_id
HAVING greatest(customer_count, order_date_count, ship_mode_count) > 1
