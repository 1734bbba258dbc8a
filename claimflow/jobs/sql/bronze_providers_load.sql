WITH hashed AS (
    SELECT *, sha256(concat_ws('||',
        coalesce(provider_id, '<null>'), coalesce(provider_name, '<null>'), coalesce(specialty, '<null>'),
        coalesce(npi, '<null>'), coalesce(city, '<null>'), coalesce(state, '<null>'))) AS record_hash
    FROM providers
), keyed AS (
    SELECT *, CASE WHEN provider_id IS NULL THEN record_hash END AS null_key FROM hashed
), ordered AS (
    SELECT *, lag(record_hash) OVER (PARTITION BY provider_id, null_key ORDER BY landed_at, batch_file, record_hash) AS prev_hash
    FROM keyed
)
SELECT provider_id, provider_name, specialty, npi, city, state,
       batch_file AS source_file, record_hash, landed_at AS ingested_at, 'providers' AS record_source
FROM ordered
WHERE prev_hash IS NULL OR prev_hash <> record_hash
QUALIFY row_number() OVER (PARTITION BY provider_id, null_key ORDER BY landed_at DESC, batch_file DESC) = 1
