SELECT *, NULL::BIGINT AS correction_id FROM orders_clean ANTI JOIN deciding_corrections USING (row_id)
UNION ALL
SELECT
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
    quantity, price, discount, profit, order_year, correction_id
FROM deciding_corrections
WHERE NOT is_cancelled
