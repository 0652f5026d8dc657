SELECT
    (SELECT count(*) FROM product_records) AS row_count,
    (SELECT count(*) FROM product_records WHERE coalesce(product_id, '') = '') AS missing_ids,
    count(*) AS distinct_ids,
    count(*) FILTER (source_record_count > 1) AS repeated_ids,
    coalesce(sum(source_record_count - 1), 0)::BIGINT AS surplus_records,
    count(*) FILTER (product_name_count > 1) AS name_conflicts,
    count(*) FILTER (category_count > 1) AS category_conflicts,
    count(*) FILTER (sub_category_count > 1) AS sub_category_conflicts,
    count(*) FILTER (state_count > 1) AS state_conflicts,
    count(*) FILTER (min_unit_price < max_unit_price) AS price_conflicts
FROM products_enriched
