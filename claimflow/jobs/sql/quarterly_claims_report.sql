-- with: bronze_claims_load, bronze_members_load, bronze_providers_load, silver_member_claims
WITH checked AS (
  SELECT *, claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL AND member_name IS NOT NULL
    AND provider_name IS NOT NULL AND plan_id IS NOT NULL AND claim_month IS NOT NULL
    AND coalesce(claim_status IN ('PAID', 'DENIED', 'PENDING'), true)
    AND coalesce(regexp_full_match(member_state, '[A-Z]{2}'), true) AND coalesce(regexp_full_match(provider_state, '[A-Z]{2}'), true)
    AND coalesce(regexp_full_match(npi, '[0-9]{10}'), true)
    AND coalesce(paid_amount >= 0, true) AND coalesce(patient_responsibility >= 0, true) AS valid
  FROM silver_member_claims
)
SELECT date_trunc('quarter', claim_month)::DATE AS quarter, plan_id, count(*) FILTER (valid) AS claims,
  count(DISTINCT member_id) FILTER (valid) AS distinct_members,
  coalesce(sum(billed_amount::DECIMAL(20, 2)) FILTER (valid), 0)::DOUBLE AS total_billed_amount,
  coalesce(sum(paid_amount::DECIMAL(20, 2)) FILTER (valid), 0)::DOUBLE AS total_paid_amount,
  count(*) FILTER (NOT valid) AS excluded_claims
FROM checked GROUP BY ALL
