WITH undated AS (
    SELECT line.*, raw.order_date AS written_order_date, raw.ship_date AS written_ship_date
    FROM rejected_lines line
    JOIN orders_raw raw USING (row_id)
    WHERE regexp_full_match(dq_error_reason, '(\|?INVALID_(ORDER|SHIP)_DATE)+')
), spellings AS (
    SELECT DISTINCT unnest([written_order_date, written_ship_date]) AS written FROM undated
), readings AS (
    SELECT
        written,
        trim(written, ' ')
            .regexp_replace('[ T]\d\d?(:\d\d){1,2}$', '')
            .regexp_replace('/(\d\d)$', '/20\1')
            .regexp_extract('^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)$')
            .replace('0000', '')
            .try_strptime(['%d/%m/%Y', '%Y-%m-%d', '%m/%d/%Y'])::DATE AS day
    FROM spellings
), conventions AS (
    SELECT
        *,
        coalesce(try_cast(split_part(written, '/', 1) AS INTEGER) <> day(day), false) AS month_first,
        contains(written, '/') AND day(day) <= 12 AND day(day) <> month(day) AS reads_both_ways
    FROM readings
)
SELECT undated.* EXCLUDE (dq_error_reason) REPLACE (
    ordered.day AS order_date, shipped.day AS ship_date, year(ordered.day)::INTEGER AS order_year
),
    ordered.month_first AND shipped.reads_both_ways
        OR shipped.month_first AND ordered.reads_both_ways AS is_ambiguous
FROM undated
JOIN conventions ordered ON ordered.written = written_order_date
JOIN conventions shipped ON shipped.written = written_ship_date
WHERE shipped.day >= ordered.day
