WITH candidates AS (
    SELECT *, make_timestamp(epoch_us(valid_from))::DATE <= order_date AS in_force
    FROM orders_clean
    LEFT JOIN customer_history USING (customer_id)
)
SELECT
    row_id, customer_id, order_date, profit,
    CASE WHEN in_force THEN 'AS_OF' WHEN NOT in_force THEN 'EARLIEST' ELSE 'MISSING' END
        AS match_status,
    version_number, segment, country, state, region
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id ORDER BY if(in_force, -version_number, version_number)
)
