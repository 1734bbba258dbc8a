WITH hashed AS (
    SELECT *, sha256(concat_ws('||',
        coalesce(member_id, '<null>'), coalesce(full_name, '<null>'), coalesce(date_of_birth, '<null>'),
        coalesce(gender, '<null>'), coalesce(city, '<null>'), coalesce(state, '<null>'),
        coalesce(plan_id, '<null>'))) AS record_hash
    FROM members
), keyed AS (
    SELECT *, CASE WHEN member_id IS NULL THEN record_hash END AS null_key FROM hashed
), ordered AS (
    SELECT *, lag(record_hash) OVER (PARTITION BY member_id, null_key ORDER BY landed_at, batch_file, record_hash) AS prev_hash
    FROM keyed
)
SELECT member_id, full_name, date_of_birth, gender, city, state, plan_id,
       batch_file AS source_file, record_hash, landed_at AS ingested_at, 'members' AS record_source
FROM ordered
WHERE prev_hash IS NULL OR prev_hash <> record_hash
QUALIFY row_number() OVER (PARTITION BY member_id, null_key ORDER BY landed_at DESC, batch_file DESC) = 1
