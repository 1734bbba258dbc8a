-- with: silver_member_claims
WITH g AS (
    SELECT claim_month, provider_specialty, provider_state, count(*) AS total_claims,
        count(DISTINCT provider_id) AS distinct_providers, count(DISTINCT member_id) AS distinct_members,
        sum(CAST(paid_amount AS DECIMAL(20,2))) AS paid,
        sum(CAST(round(CAST(patient_responsibility AS DECIMAL(20,2)) * 100) AS HUGEINT)) AS resp_cents,
        count(patient_responsibility) AS resp_n,
        count(*) FILTER (WHERE is_high_cost_claim) AS high_cost_claim_count,
        max(last_touched_at) AS source_max_last_touched_at
    FROM silver_member_claims GROUP BY ALL
)
SELECT claim_month, provider_specialty, provider_state, CAST(total_claims AS BIGINT) AS total_claims,
    CAST(distinct_providers AS BIGINT) AS distinct_providers, CAST(distinct_members AS BIGINT) AS distinct_members,
    CAST(paid AS DOUBLE) AS total_paid_amount,
    CASE WHEN resp_n > 0 THEN sign(resp_cents) * ((2 * abs(resp_cents) + resp_n) // (2 * resp_n)) / 100.0 END AS average_patient_responsibility,
    CAST(high_cost_claim_count AS BIGINT) AS high_cost_claim_count, source_max_last_touched_at
FROM g
