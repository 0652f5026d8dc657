WITH grouped AS (
    SELECT order_year, ship_mode, list_sort(list((ship_date - order_date)::INTEGER)) AS delays
    FROM orders_clean
    GROUP BY ALL
)
SELECT
    order_year, ship_mode,
    len(delays) AS line_count,
    list_avg(delays) AS mean_days,
    delays[(line_count + 1) // 2] AS median_days,
    delays[(95 * line_count + 99) // 100] AS p95_days,
    delays[-1] AS max_days
FROM grouped
