-- with: silver_member_claims, specialty_stats
SELECT m.claim_id, m.provider_id, m.provider_name, m.provider_specialty, m.service_date, m.billed_amount,
       s.specialty_avg, s.threshold_3sigma,
       CASE WHEN s.specialty_stddev <> 0 THEN round((m.billed_amount - s.specialty_avg) / s.specialty_stddev, 2) END AS z_score,
       'AMOUNT_ANOMALY_3SIGMA' AS fraud_pattern,
       CASE WHEN m.billed_amount >= s.specialty_avg + 5 * s.specialty_stddev THEN 'critical' ELSE 'high' END AS severity
FROM silver_member_claims m JOIN specialty_stats s ON m.provider_specialty = s.provider_specialty
WHERE m.billed_amount >= s.threshold_3sigma
