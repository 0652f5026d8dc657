WITH first_loads AS (
    SELECT product_id, make_timestamp(epoch_us(min(ingested_at)))::DATE AS first_load
    FROM product_records
    GROUP BY product_id
)
SELECT
    row_id, product_id, order_year, product_category, product_sub_category, profit,
    (first_load - load_date)::INTEGER AS wait_days
FROM order_enriched
JOIN (SELECT row_id, load_date FROM judged_lines) USING (row_id)
JOIN first_loads USING (product_id)
WHERE product_lookup_status = 'MATCHED' AND load_date < first_load
