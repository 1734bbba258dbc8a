-- with: silver_member_claims
WITH g AS (
    SELECT claim_month, plan_id, claim_status, count(*) AS claim_count,
        sum(CAST(billed_amount AS DECIMAL(20,2))) AS billed, sum(CAST(paid_amount AS DECIMAL(20,2))) AS paid,
        sum(CAST(round(CAST(patient_responsibility AS DECIMAL(20,2)) * 100) AS HUGEINT)) AS resp_cents,
        count(patient_responsibility) AS resp_n,
        max(last_touched_at) AS source_max_last_touched_at
    FROM silver_member_claims GROUP BY ALL
)
SELECT claim_month, plan_id, claim_status, CAST(claim_count AS BIGINT) AS claim_count,
    CAST(billed AS DOUBLE) AS total_billed_amount, CAST(paid AS DOUBLE) AS total_paid_amount,
    CASE WHEN resp_n > 0 THEN sign(resp_cents) * ((2 * abs(resp_cents) + resp_n) // (2 * resp_n)) / 100.0 END AS average_patient_responsibility,
    source_max_last_touched_at
FROM g
