-- with: silver_member_claims
SELECT claim_id, member_id, provider_id, service_date, procedure_code, billed_amount,
       'HIGH_VOLUME_PROVIDER' AS fraud_type, CASE WHEN n >= 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM (SELECT *, count(*) OVER (PARTITION BY provider_id, service_date) AS n
      FROM silver_member_claims WHERE service_date IS NOT NULL)
WHERE n >= 10
ORDER BY claim_id LIMIT 100
