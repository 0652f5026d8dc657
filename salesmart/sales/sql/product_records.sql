SELECT
    upper(trim(product_id, ' ')) AS product_id,
    trim(category, ' ') AS category,
    trim(sub_category, ' ') AS sub_category,
    trim(product_name, ' ') AS product_name,
    trim(state, ' ') AS state,
    price_per_product,
    ingested_at
FROM products_raw
