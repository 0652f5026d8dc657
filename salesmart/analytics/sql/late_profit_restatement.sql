WITH dated AS (
    SELECT *,
        date_trunc('month', order_date)::DATE AS order_month,
        load_date > last_day(order_date) + 15 AS late
    FROM judged_lines
    WHERE is_valid
)
SELECT
    order_month,
    count(*) AS line_count,
    count(*) FILTER (late) AS late_line_count,
    sum(if(late, 0, profit))::DECIMAL(28, 2) AS profit_at_close,
    sum(if(late, profit, 0))::DECIMAL(28, 2) AS late_profit,
    sum(profit)::DECIMAL(28, 2) AS final_profit,
    max(ingested_at) AS last_ingested_at
FROM dated
GROUP BY order_month
