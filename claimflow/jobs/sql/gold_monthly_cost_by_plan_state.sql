-- with: silver_member_claims
WITH g AS (
    SELECT claim_month, plan_id, member_state, count(*) AS total_claims,
        count(DISTINCT member_id) AS distinct_members, count(DISTINCT provider_id) AS distinct_providers,
        sum(CAST(billed_amount AS DECIMAL(20,2))) AS billed, sum(CAST(paid_amount AS DECIMAL(20,2))) AS paid,
        sum(CAST(round(CAST(paid_amount AS DECIMAL(20,2)) * 100) AS HUGEINT)) AS paid_cents,
        count(paid_amount) AS paid_n,
        max(last_touched_at) AS source_max_last_touched_at
    FROM silver_member_claims GROUP BY ALL
)
SELECT claim_month, plan_id, member_state, CAST(total_claims AS BIGINT) AS total_claims,
    CAST(distinct_members AS BIGINT) AS distinct_members, CAST(distinct_providers AS BIGINT) AS distinct_providers,
    CAST(billed AS DOUBLE) AS total_billed_amount, CAST(paid AS DOUBLE) AS total_paid_amount,
    CASE WHEN paid_n > 0 THEN sign(paid_cents) * ((2 * abs(paid_cents) + paid_n) // (2 * paid_n)) / 100.0 END AS average_paid_amount,
    source_max_last_touched_at,
    CASE WHEN billed IS NULL THEN NULL WHEN billed = 0 THEN 0.0
         ELSE sign(paid) * sign(billed) * ((20000 * abs(CAST(paid * 100 AS HUGEINT)) + abs(CAST(billed * 100 AS HUGEINT))) // (2 * abs(CAST(billed * 100 AS HUGEINT)))) / 10000.0 END AS paid_to_billed_ratio
FROM g
