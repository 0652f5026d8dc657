WITH bare AS (
    SELECT trim(COLUMNS(* EXCLUDE (source_file, ingested_at, run_id)), ' '), ingested_at
    FROM customers_raw
), tidied AS (
    SELECT *,
        trim(replace(replace(
            regexp_replace(customer_name, '[^A-Za-z''-]+', ' ', 'g'), ' -', '-'), '- ', '-'), ' '
        ) AS letters,
        regexp_replace(postal_code, '\.0$', '') AS code,
        nullif(nullif(phone, ''), '#ERROR!') AS number
    FROM bare
)
SELECT
    upper(customer_id) AS customer_id,
    customer_name AS customer_name_raw,
    coalesce(nullif(letters, ''), 'Unknown') AS customer_name,
    lower(email) AS email,
    number AS phone,
    address, segment, country, city, state,
    if(regexp_full_match(code, '[0-9]{1,4}'), lpad(code, 5, '0'), code) AS postal_code,
    region,
    CASE
        WHEN coalesce(tidied.customer_name, '') = '' THEN 'MISSING'
        WHEN letters = tidied.customer_name THEN 'VALID'
        ELSE 'CLEANED'
    END AS customer_name_quality_flag,
    if(regexp_full_match(tidied.email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+'), 'VALID', 'INVALID')
        AS email_quality_flag,
    if(number IS NULL, 'INVALID', 'VALID') AS phone_quality_flag,
    ingested_at
FROM tidied
