WITH hashed AS (
    SELECT *, sha256(concat_ws('||',
        coalesce(claim_id, '<null>'), coalesce(member_id, '<null>'), coalesce(provider_id, '<null>'),
        coalesce(service_date, '<null>'), coalesce(diagnosis_code, '<null>'), coalesce(procedure_code, '<null>'),
        coalesce(CAST(billed_amount AS VARCHAR), '<null>'), coalesce(CAST(paid_amount AS VARCHAR), '<null>'),
        coalesce(claim_status, '<null>'))) AS record_hash
    FROM claims
), keyed AS (
    SELECT *, CASE WHEN claim_id IS NULL THEN record_hash END AS null_key FROM hashed
), ordered AS (
    SELECT *, lag(record_hash) OVER (PARTITION BY claim_id, null_key ORDER BY landed_at, batch_file, record_hash) AS prev_hash
    FROM keyed
)
SELECT claim_id, member_id, provider_id, service_date, diagnosis_code, procedure_code, billed_amount, paid_amount,
       claim_status, batch_file AS source_file, record_hash, landed_at AS ingested_at, 'claims' AS record_source
FROM ordered
WHERE prev_hash IS NULL OR prev_hash <> record_hash
QUALIFY row_number() OVER (PARTITION BY claim_id, null_key ORDER BY landed_at DESC, batch_file DESC) = 1
