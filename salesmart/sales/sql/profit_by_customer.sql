SELECT customer_id, customer_name, sum(profit)::DECIMAL(29, 2) AS total_profit
FROM order_enriched
GROUP BY ALL
