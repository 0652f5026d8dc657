WITH this_year AS (
    SELECT order_year, product_category, customer_id, total_profit AS later
    FROM category_customer_profit
), year_before AS (
    SELECT order_year + 1 AS order_year, product_category, customer_id, total_profit AS earlier
    FROM category_customer_profit
)
SELECT
    order_year, product_category,
    sum(later)::DECIMAL(28, 2) AS total_profit,
    coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS previous_profit,
    coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS gained_profit,
    coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS lost_profit,
    coalesce(sum(later - earlier), 0)::DECIMAL(28, 2) AS kept_change
FROM this_year
FULL JOIN year_before USING (order_year, product_category, customer_id)
GROUP BY order_year, product_category
HAVING count(later) > 0
