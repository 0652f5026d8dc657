WITH days AS (
    SELECT customer_id, order_date, sum(profit)::DECIMAL(28, 2) AS day_profit
    FROM orders_clean
    GROUP BY ALL
)
SELECT
    d.*,
    sum(e.day_profit) FILTER (year(e.order_date) = year(d.order_date))::DECIMAL(28, 2)
        AS year_to_date_profit,
    sum(e.day_profit) FILTER (d.order_date - e.order_date < 90)::DECIMAL(28, 2)
        AS trailing_90_day_profit,
    min(nullif(d.order_date - e.order_date, 0))::INTEGER AS days_since_previous
FROM days d
JOIN days e ON e.customer_id = d.customer_id AND e.order_date <= d.order_date
GROUP BY ALL
