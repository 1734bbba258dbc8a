-- with: silver_member_claims
SELECT provider_specialty, avg(billed_amount) AS specialty_avg, stddev_pop(billed_amount) AS specialty_stddev,
       avg(billed_amount) + 3 * stddev_pop(billed_amount) AS threshold_3sigma
FROM silver_member_claims WHERE billed_amount > 0 GROUP BY provider_specialty
