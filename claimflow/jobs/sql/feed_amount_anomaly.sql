-- with: silver_member_claims
WITH s AS (
    SELECT provider_specialty, avg(billed_amount) AS mu, stddev_samp(billed_amount) AS sd
    FROM silver_member_claims GROUP BY provider_specialty
)
SELECT m.claim_id, m.member_id, m.provider_id, m.service_date, m.procedure_code, m.billed_amount,
       'AMOUNT_ANOMALY' AS fraud_type, 'MEDIUM' AS severity
FROM silver_member_claims m JOIN s ON m.provider_specialty IS NOT DISTINCT FROM s.provider_specialty
WHERE s.sd > 0 AND m.billed_amount > s.mu + 3 * s.sd
ORDER BY m.claim_id LIMIT 50
