SELECT *,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY
            len(list_filter(
                [customer_name, email, phone, address, country, city, state, postal_code],
                lambda value: value <> ''
            )) DESC,
            customer_name, email NULLS FIRST, customer_name_raw NULLS FIRST, phone NULLS FIRST,
            address NULLS FIRST, segment NULLS FIRST, country NULLS FIRST, city NULLS FIRST,
            state NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST
    ) AS preference,
    count(*) OVER (PARTITION BY customer_id) AS source_record_count
FROM customer_records_cleaned
WHERE customer_id IS NOT NULL
