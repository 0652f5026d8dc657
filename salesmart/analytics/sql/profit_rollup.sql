SELECT
    (3 - bit_count(grouping(order_year, product_category, product_sub_category)))::INTEGER AS depth,
    order_year, product_category, product_sub_category,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(price)::DECIMAL(28, 2) AS total_price,
    sum(profit)::DECIMAL(28, 2) AS total_profit
FROM order_enriched
GROUP BY ROLLUP (order_year, product_category, product_sub_category)
HAVING count(*) > 0
