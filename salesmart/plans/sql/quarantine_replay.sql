WITH held AS (
    SELECT
        row_id,
        count(*) AS rejected_rows,
        bool_and(dq_error_reason = 'DUPLICATE_ROW_ID') AND count(DISTINCT line) = 1 AS mere_copies,
        first({order_id: order_id, order_date: order_date, customer_id: customer_id,
               product_id: product_id, profit: profit}) AS one_copy
    FROM rejected_lines line
    WHERE row_id IS NOT NULL
    GROUP BY row_id
), resolved AS (
    SELECT
        row_id, rejected_rows,
        CASE
            WHEN is_cancelled THEN 'CANCELLED'
            WHEN NOT is_cancelled THEN 'CORRECTED'
            WHEN mere_copies THEN 'DEDUPLICATED'
            ELSE 'OPEN'
        END AS resolution,
        CASE resolution
            WHEN 'DEDUPLICATED' THEN one_copy
            WHEN 'CORRECTED' THEN {order_id: order_id, order_date: order_date,
                                   customer_id: customer_id, product_id: product_id, profit: profit}
        END AS released
    FROM held
    LEFT JOIN deciding_corrections USING (row_id)
)
SELECT row_id, rejected_rows, resolution, released.* FROM resolved
