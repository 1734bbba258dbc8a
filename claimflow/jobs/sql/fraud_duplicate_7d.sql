-- with: silver_member_claims
SELECT a.claim_id, a.member_id, a.procedure_code, a.service_date, a.billed_amount,
       CAST(count(*) AS BIGINT) AS claims_in_7d_window, 'DUPLICATE_CLAIM_7D' AS fraud_pattern, 'high' AS severity
FROM silver_member_claims a
JOIN silver_member_claims b
  ON a.member_id = b.member_id AND a.procedure_code IS NOT DISTINCT FROM b.procedure_code
 AND ((a.service_date IS NULL AND b.service_date IS NULL)
      OR (b.service_date BETWEEN a.service_date - 6 AND a.service_date))
WHERE a.claim_status IS NOT NULL AND a.claim_status <> 'DENIED'
  AND b.claim_status IS NOT NULL AND b.claim_status <> 'DENIED'
GROUP BY a.claim_id, a.member_id, a.procedure_code, a.service_date, a.billed_amount
HAVING count(*) > 1
