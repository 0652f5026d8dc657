SELECT
    product_category, product_sub_category, discount,
    count(*) AS line_count,
    count(*) FILTER (profit < 0) AS loss_line_count,
    sum(price)::DECIMAL(28, 2) AS total_price,
    sum(profit)::DECIMAL(28, 2) AS total_profit,
    sum(least(profit, 0))::DECIMAL(28, 2) AS total_loss,
    sum(profit)::DOUBLE / nullif(sum(price), 0) AS margin
FROM order_enriched
GROUP BY ALL
