WITH cells AS (
    SELECT 'orders_raw' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_raw UNION ALL BY NAME SELECT NULL AS run_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id))))
    UNION ALL
    SELECT 'customers_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_raw UNION ALL BY NAME SELECT NULL AS run_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id))))
    UNION ALL
    SELECT 'products_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products_raw UNION ALL BY NAME SELECT NULL AS run_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id))))
), kinds AS (
    SELECT *,
        column_name NOT IN ('row_id', 'quantity', 'price', 'discount', 'profit', 'price_per_product')
            AS is_text
    FROM cells
    WHERE column_name NOT IN ('source_file', 'ingested_at')
)
-- The added row without a run id keeps the columns of an empty table, and is not counted.
SELECT
    table_name, column_name,
    count(run_id) AS row_count,
    count(run_id) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(value, ' ') NOT IN ('', value)), NULL) AS padded_count,
    if(is_text, coalesce(max(length(value)), 0), NULL)::INTEGER AS max_length
FROM kinds
GROUP BY table_name, column_name, is_text
