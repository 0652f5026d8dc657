WITH started AS (
    SELECT *,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM orders_clean
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM started GROUP BY ALL
), cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers,
        sum(profit)::DECIMAL(28, 2) AS total_profit
    FROM started
    GROUP BY ALL
)
SELECT
    cohort_month, months_since, cohort_size, active_customers,
    active_customers::DOUBLE / cohort_size AS retention,
    total_profit,
    (sum(total_profit) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(28, 2)
        AS cumulative_profit
FROM cells
JOIN sizes USING (cohort_month)
