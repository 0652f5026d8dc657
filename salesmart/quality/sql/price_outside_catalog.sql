SELECT
    row_id, product_id, quantity, price, min_unit_price, max_unit_price,
    CASE
        WHEN quantity * min_unit_price::DECIMAL(28, 4) - price > 0.01 THEN 'BELOW'
        WHEN price - quantity * max_unit_price::DECIMAL(28, 4) > 0.01 THEN 'ABOVE'
    END AS direction
FROM orders_clean
JOIN products_enriched USING (product_id)
WHERE direction IS NOT NULL
