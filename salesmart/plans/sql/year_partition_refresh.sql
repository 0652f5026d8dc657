SELECT
    order_year,
    count(*) AS line_count,
    sum(profit)::DECIMAL(28, 2) AS total_profit,
    count(*) FILTER (load_date >= DATE '2024-02-01') AS new_line_count,
    new_line_count > 0 AS rewritten
FROM judged_lines
WHERE is_valid
GROUP BY order_year
