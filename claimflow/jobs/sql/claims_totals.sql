-- with: silver_member_claims
SELECT CAST(count(*) AS BIGINT) AS total_claims_processed,
       CAST(coalesce(sum(CAST(paid_amount AS DECIMAL(20,2))), 0) AS DOUBLE) AS total_paid_amount
FROM silver_member_claims
