SELECT *,
    row_number() OVER ranking AS profit_rank,
    (sum(total_profit) OVER ranking)::DECIMAL(29, 2) AS cumulative_profit,
    if(sum(total_profit) OVER () > 0, cumulative_profit::DOUBLE / sum(total_profit) OVER (), NULL)
        AS cumulative_share
FROM profit_by_customer
WINDOW ranking AS (ORDER BY total_profit DESC, customer_id)
