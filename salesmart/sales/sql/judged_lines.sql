WITH typed AS (
    SELECT
        row_id,
        trim(order_id, ' ') AS order_id,
        try_strptime(
            regexp_extract(order_date, '^ *(\d\d?/\d\d?/\d{4}) *$', 1).replace('/0000', ''), '%d/%m/%Y'
        )::DATE AS order_date,
        try_strptime(
            regexp_extract(ship_date, '^ *(\d\d?/\d\d?/\d{4}) *$', 1).replace('/0000', ''), '%d/%m/%Y'
        )::DATE AS ship_date,
        trim(ship_mode, ' ') AS ship_mode,
        upper(trim(customer_id, ' ')) AS customer_id,
        upper(trim(product_id, ' ')) AS product_id,
        quantity, price, discount,
        if(abs(profit) < 100000000000000, profit, NULL) AS profit,
        ingested_at, run_id,
        count(row_id) OVER (PARTITION BY row_id) AS copies
    FROM orders_raw
)
SELECT * EXCLUDE (copies),
    year(order_date)::INTEGER AS order_year,
    concat_ws('|',
        if(row_id IS NULL, 'MISSING_ROW_ID', NULL),
        if(copies > 1, 'DUPLICATE_ROW_ID', NULL),
        if(order_id <> '', NULL, 'MISSING_ORDER_ID'),
        if(order_date IS NULL, 'INVALID_ORDER_DATE', NULL),
        if(ship_date IS NULL, 'INVALID_SHIP_DATE', NULL),
        if(ship_date < order_date, 'SHIP_DATE_BEFORE_ORDER_DATE', NULL),
        if(ship_mode <> '', NULL, 'MISSING_SHIP_MODE'),
        if(customer_id <> '', NULL, 'MISSING_CUSTOMER_ID'),
        if(product_id <> '', NULL, 'MISSING_PRODUCT_ID'),
        if(quantity >= 1, NULL, 'INVALID_QUANTITY'),
        if(price >= 0, NULL, 'INVALID_PRICE'),
        if(discount BETWEEN 0 AND 1, NULL, 'INVALID_DISCOUNT'),
        if(profit IS NULL, 'MISSING_PROFIT', NULL)
    ) AS dq_error_reason,
    dq_error_reason = '' AS is_valid,
    make_timestamp(epoch_us(ingested_at))::DATE AS load_date
FROM typed
