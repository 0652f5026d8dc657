WITH stages AS (
    SELECT 'raw' AS stage, count(*) AS lines, sum(profit) AS profit FROM orders_raw
    UNION ALL SELECT 'checked', count(*), sum(profit) FROM orders_checked
    UNION ALL SELECT 'clean', count(*), sum(profit) FROM orders_clean
    UNION ALL SELECT 'enriched', count(*), sum(profit) FROM order_enriched
    UNION ALL SELECT 'aggregate', sum(order_line_count), sum(total_profit) FROM profit_aggregate
), comparisons (comparison, source, target) AS (
    VALUES ('split', 'raw', 'checked'), ('enrich', 'clean', 'enriched'),
           ('aggregate', 'enriched', 'aggregate'), ('end_to_end', 'raw', 'aggregate')
)
SELECT
    comparison,
    s.lines::BIGINT AS source_lines,
    coalesce(t.lines, 0)::BIGINT AS target_lines,
    coalesce(s.profit, 0)::DECIMAL(28, 2) AS source_profit,
    coalesce(t.profit, 0)::DECIMAL(28, 2) AS target_profit,
    source_lines = target_lines AS lines_match,
    source_profit = target_profit AS profit_match
FROM comparisons
JOIN stages s ON s.stage = source
JOIN stages t ON t.stage = target
