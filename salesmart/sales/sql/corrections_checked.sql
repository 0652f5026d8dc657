WITH written AS (
    SELECT DISTINCT * REPLACE (
        regexp_extract(order_date, '^ *(\d\d?/\d\d?/\d{4}) *$', 1) AS order_date,
        regexp_extract(ship_date, '^ *(\d\d?/\d\d?/\d{4}) *$', 1) AS ship_date,
        regexp_extract(quantity, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS quantity,
        regexp_extract(price, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS price,
        regexp_extract(discount, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
            AS discount,
        regexp_extract(profit, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
            AS profit
    )
    FROM order_corrections
), typed AS (
    SELECT
        correction_id, row_id,
        trim(order_id, ' ') AS order_id,
        try_strptime(replace(order_date, '/0000', ''), '%d/%m/%Y')::DATE AS order_date,
        try_strptime(replace(ship_date, '/0000', ''), '%d/%m/%Y')::DATE AS ship_date,
        trim(ship_mode, ' ') AS ship_mode,
        upper(trim(customer_id, ' ')) AS customer_id,
        upper(trim(product_id, ' ')) AS product_id,
        try_cast(quantity AS INTEGER) AS quantity,
        try_cast(price AS DECIMAL(18, 2)) AS price,
        try_cast(discount AS DECIMAL(5, 2)) AS discount,
        round(try_cast(profit AS DECIMAL(18, 4)), 2)::DECIMAL(18, 2) AS profit,
        is_cancelled, changed_at, ingested_at
    FROM written
)
SELECT * EXCLUDE (is_cancelled, changed_at, ingested_at),
    year(order_date)::INTEGER AS order_year,
    is_cancelled, changed_at, ingested_at,
    concat_ws('|',
        if(row_id IS NULL, 'MISSING_ROW_ID', NULL),
        if(is_cancelled OR order_id <> '', NULL, 'MISSING_ORDER_ID'),
        if(is_cancelled OR order_date IS NOT NULL, NULL, 'INVALID_ORDER_DATE'),
        if(is_cancelled OR ship_date IS NOT NULL, NULL, 'INVALID_SHIP_DATE'),
        if(NOT is_cancelled AND ship_date < order_date, 'SHIP_DATE_BEFORE_ORDER_DATE', NULL),
        if(is_cancelled OR ship_mode <> '', NULL, 'MISSING_SHIP_MODE'),
        if(is_cancelled OR customer_id <> '', NULL, 'MISSING_CUSTOMER_ID'),
        if(is_cancelled OR product_id <> '', NULL, 'MISSING_PRODUCT_ID'),
        if(is_cancelled OR quantity >= 1, NULL, 'INVALID_QUANTITY'),
        if(is_cancelled OR price >= 0, NULL, 'INVALID_PRICE'),
        if(is_cancelled OR discount BETWEEN 0 AND 1, NULL, 'INVALID_DISCOUNT'),
        if(is_cancelled OR profit IS NOT NULL, NULL, 'MISSING_PROFIT')
    ) AS dq_error_reason,
    dq_error_reason = '' AS is_valid
FROM typed
