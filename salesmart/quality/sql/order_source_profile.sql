WITH covered AS (
    SELECT *,
        product_id <> '' AND product_id NOT IN (SELECT product_id FROM products_enriched)
            AS no_product,
        customer_id <> '' AND customer_id NOT IN (SELECT customer_id FROM customers_enriched)
            AS no_customer
    FROM orders_checked
)
SELECT
    count(*) AS row_count,
    count(DISTINCT row_id) AS distinct_row_ids,
    count(DISTINCT nullif(order_id, '')) AS distinct_order_ids,
    count(*) FILTER (price < 0) AS negative_prices,
    count(*) FILTER (quantity < 1) AS non_positive_quantities,
    count(*) FILTER (discount < 0 OR discount > 1) AS discounts_out_of_range,
    count(*) FILTER (ship_date < order_date) AS shipped_before_ordered,
    min(order_year) AS first_year,
    max(order_year) AS last_year,
    coalesce(sum(profit), 0)::DECIMAL(28, 2) AS total_profit,
    count(DISTINCT product_id) FILTER (no_product) AS unlisted_product_ids,
    count(*) FILTER (no_product) AS unlisted_product_lines,
    count(DISTINCT customer_id) FILTER (no_customer) AS unlisted_customer_ids,
    count(*) FILTER (no_customer) AS unlisted_customer_lines
FROM covered
