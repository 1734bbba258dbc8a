-- with: silver_member_claims
SELECT a.claim_id, a.member_id, a.provider_id, a.service_date, a.procedure_code, a.billed_amount,
       'DUPLICATE_CLAIM' AS fraud_type, 'HIGH' AS severity
FROM silver_member_claims a
WHERE a.service_date IS NOT NULL AND EXISTS (
    SELECT 1 FROM silver_member_claims b
    WHERE b.claim_id <> a.claim_id AND b.member_id = a.member_id
      AND b.procedure_code IS NOT DISTINCT FROM a.procedure_code
      AND b.service_date BETWEEN a.service_date - 7 AND a.service_date)
ORDER BY a.claim_id LIMIT 100
