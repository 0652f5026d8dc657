WITH margins AS (
    SELECT
        row_id, product_sub_category, price, profit,
        (profit::DECIMAL(28, 2) * 100)::BIGINT::DOUBLE / (price::DECIMAL(28, 2) * 100)::BIGINT
            AS margin
    FROM order_enriched
    WHERE price > 0
), quartiles AS (
    SELECT
        product_sub_category,
        list_sort(list(margin))[(count(*) + 3) // 4] AS lower_quartile,
        list_sort(list(margin))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM margins
    GROUP BY product_sub_category
)
SELECT *
FROM margins
JOIN quartiles USING (product_sub_category)
WHERE lower_quartile - margin > 3 * (upper_quartile - lower_quartile)
    OR margin - upper_quartile > 3 * (upper_quartile - lower_quartile)
