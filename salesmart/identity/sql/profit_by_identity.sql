WITH attributed AS (
    SELECT coalesce(identity_id, customer_id) AS identity_id, customer_id AS buyer, order_id, profit
    FROM orders_clean
    LEFT JOIN customer_identity_clusters USING (customer_id)
)
SELECT
    identity_id,
    coalesce(customer_name, 'Unknown') AS customer_name,
    count(DISTINCT buyer) AS buying_ids,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    sum(profit)::DECIMAL(28, 2) AS total_profit
FROM attributed
LEFT JOIN customers_enriched ON customer_id = identity_id
GROUP BY ALL
