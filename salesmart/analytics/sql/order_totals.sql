SELECT
    order_id,
    arg_min(customer_id, row_id) AS customer_id,
    arg_min(order_date, row_id) AS order_date,
    max(ship_date) AS last_ship_date,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(price)::DECIMAL(28, 2) AS total_price,
    round(sum(price::DECIMAL(28, 2) * (1 - discount)), 2)::DECIMAL(28, 2) AS net_amount,
    sum(profit)::DECIMAL(28, 2) AS total_profit
FROM orders_clean
GROUP BY order_id
