WITH monthly AS (
    SELECT *,
        date_trunc('month', load_date)::DATE AS load_month,
        count(*) OVER (PARTITION BY load_month) AS loaded
    FROM judged_lines
)
SELECT
    load_month, reason_code,
    count(*) AS row_count,
    count(*) FILTER (dq_error_reason = reason_code) AS sole_reason_count,
    coalesce(sum(profit), 0)::DECIMAL(28, 2) AS held_profit,
    count(*)::DOUBLE / loaded AS share_of_load
FROM (SELECT *, unnest(split(dq_error_reason, '|')) AS reason_code FROM monthly WHERE NOT is_valid)
GROUP BY load_month, reason_code, loaded
