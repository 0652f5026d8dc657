SELECT
    row_id,
    count(*) AS copy_count,
    count(DISTINCT (
        order_id, order_date, ship_date, ship_mode, customer_id, product_id,
        quantity, price, discount, profit
    )) AS variant_count,
    count(DISTINCT run_id) AS run_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    CASE
        WHEN variant_count > 1 THEN 'CONFLICT'
        WHEN run_count > 1 THEN 'REDELIVERED'
        ELSE 'REPEATED_IN_LOAD'
    END AS kind
FROM judged_lines
GROUP BY row_id
HAVING count(row_id) > 1
