SELECT
    count(*) AS row_count,
    count(DISTINCT nullif(customer_id, '')) AS distinct_ids,
    count(*) - count(nullif(customer_id, '')) AS missing_ids,
    count(*) FILTER (customer_name_quality_flag = 'MISSING') AS missing_names,
    count(*) FILTER (regexp_matches(customer_name_raw, '[0-9]')) AS names_with_digits,
    (SELECT count(*) FROM customers_raw WHERE trim(phone, ' ') = '#ERROR!') AS error_phones,
    (SELECT count(*) FROM customers_raw WHERE regexp_full_match(postal_code, ' *\d{1,4}(\.0)? *'))
        AS short_postal_codes,
    count(*) FILTER (email <> '' AND email_quality_flag = 'INVALID') AS malformed_emails
FROM customer_records_cleaned
