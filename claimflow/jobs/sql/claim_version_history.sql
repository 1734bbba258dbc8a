SELECT claim_id, CAST(count(*) AS BIGINT) AS rows_received, CAST(count(DISTINCT batch_file) AS BIGINT) AS files,
       CAST(count(DISTINCT (member_id, provider_id, service_date, diagnosis_code, procedure_code, billed_amount,
                            paid_amount, claim_status)) AS BIGINT) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT (member_id, provider_id, service_date, diagnosis_code, procedure_code, billed_amount,
                       paid_amount, claim_status)) > 1 AS changed
FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id
