SELECT
    order_year, product_category, side,
    (row_number() OVER (
        PARTITION BY order_year, product_category, side
        ORDER BY if(side = 'TOP', -total_profit, total_profit), customer_id
    ))::INTEGER AS profit_rank,
    customer_id, customer_name, total_profit
FROM (SELECT *, unnest(['TOP', 'BOTTOM']) AS side FROM category_customer_profit)
QUALIFY profit_rank <= 10
