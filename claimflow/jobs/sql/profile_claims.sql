-- with: bronze_claims_load
SELECT claim_status, CAST(count(*) AS BIGINT) AS claim_count,
       CAST(count(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS missing_claim_id_count,
       CAST(count(*) FILTER (WHERE member_id IS NULL) AS BIGINT) AS missing_member_id_count,
       CAST(count(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS missing_provider_id_count,
       CAST(count(*) FILTER (WHERE paid_amount < 0) AS BIGINT) AS negative_paid_amount_count
FROM bronze_claims_load GROUP BY claim_status
