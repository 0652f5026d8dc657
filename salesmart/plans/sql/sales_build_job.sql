SELECT 'customers_enriched' AS table_name, count(*) AS row_count, NULL::DECIMAL(28, 2) AS total_profit
FROM customers_enriched
UNION ALL SELECT 'products_enriched', count(*), NULL FROM products_enriched
UNION ALL SELECT 'orders_clean', count(*), coalesce(sum(profit), 0)::DECIMAL(28, 2) FROM orders_clean
UNION ALL
SELECT 'orders_quarantine', count(*), coalesce(sum(profit), 0)::DECIMAL(28, 2) FROM rejected_lines
UNION ALL
SELECT 'order_enriched', count(*), coalesce(sum(profit), 0)::DECIMAL(28, 2) FROM order_enriched
UNION ALL
SELECT 'profit_aggregate', count(*), coalesce(sum(total_profit), 0)::DECIMAL(28, 2)
FROM profit_aggregate
