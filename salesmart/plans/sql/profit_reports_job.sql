SELECT report, order_year, product_category, customer_id, customer_name, total_profit
FROM (
    SELECT 'year' AS report, * FROM profit_by_year
    UNION ALL BY NAME SELECT 'year_category' AS report, * FROM profit_by_year_category
    UNION ALL BY NAME SELECT 'customer' AS report, * FROM profit_by_customer
    UNION ALL BY NAME SELECT 'customer_year' AS report, * FROM profit_by_customer_year
)
