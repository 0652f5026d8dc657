WITH days AS (
    SELECT load_date, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS rejected_count
    FROM judged_lines
    GROUP BY load_date
)
SELECT *,
    rejected_count::DOUBLE / row_count AS reject_rate,
    (sum(rejected_count) OVER recent)::DOUBLE / sum(row_count) OVER recent AS baseline_rate,
    rejected_count >= 5 AND coalesce(
        rejected_count * sum(row_count) OVER recent > 3 * row_count * sum(rejected_count) OVER recent,
        false
    ) AS is_alert
FROM days
WINDOW recent AS (
    ORDER BY load_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
