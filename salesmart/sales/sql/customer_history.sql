WITH per_load AS (
    SELECT *, [segment, country, city, state, postal_code, region] AS tracked
    FROM customer_records_ranked
    QUALIFY preference = min(preference) OVER (PARTITION BY customer_id, ingested_at)
), changes AS (
    SELECT * FROM per_load
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY ingested_at)
)
SELECT
    customer_id,
    (row_number() OVER timeline)::INTEGER AS version_number,
    segment, country, city, state, postal_code, region,
    ingested_at AS valid_from,
    lead(ingested_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY ingested_at)
