-- with: silver_member_claims
SELECT claim_id, provider_id, provider_name, provider_specialty, service_date, billed_amount,
       claims_on_day, 'HIGH_VOLUME_PROVIDER_DAY' AS fraud_pattern,
       CASE WHEN claims_on_day >= 20 THEN 'critical' ELSE 'high' END AS severity
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY provider_id, service_date) AS BIGINT) AS claims_on_day
      FROM silver_member_claims)
WHERE claims_on_day >= 10
