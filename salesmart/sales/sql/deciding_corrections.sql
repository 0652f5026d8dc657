SELECT *, count(*) OVER (PARTITION BY row_id) AS correction_count
FROM corrections_checked
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, correction_id DESC) = 1
