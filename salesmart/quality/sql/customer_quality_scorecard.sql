SELECT
    coalesce(nullif(country, ''), 'Unknown') AS country,
    coalesce(nullif(segment, ''), 'Unknown') AS segment,
    count(*) AS customer_count,
    count(*) FILTER (customer_name_quality_flag = 'MISSING') AS missing_names,
    count(*) FILTER (customer_name_quality_flag = 'CLEANED') AS cleaned_names,
    count(*) FILTER (email_quality_flag = 'INVALID') AS invalid_emails,
    count(*) FILTER (phone_quality_flag = 'INVALID') AS invalid_phones,
    count(*) FILTER ('VALID' NOT IN (email_quality_flag, phone_quality_flag)) AS unreachable,
    count(*) FILTER (source_record_count > 1) AS repeated,
    avg((
        customer_name_quality_flag = 'VALID'
        AND 'INVALID' NOT IN (email_quality_flag, phone_quality_flag)
    )::INTEGER) AS valid_share
FROM customers_enriched
GROUP BY ALL
