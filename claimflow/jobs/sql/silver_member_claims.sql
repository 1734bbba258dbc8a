-- with: bronze_claims_load, bronze_members_load, bronze_providers_load
WITH c AS (
    SELECT *,
        CASE WHEN regexp_full_match(service_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) END AS sdate
    FROM bronze_claims_load
    WHERE claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL
      AND paid_amount IS NOT NULL AND NOT (paid_amount < 0)
), m AS (
    SELECT member_id, full_name AS member_name,
        CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS date_of_birth,
        gender,
        array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS member_city,
        upper(trim(state)) AS member_state, plan_id, ingested_at AS m_ingested
    FROM bronze_members_load WHERE member_id IS NOT NULL
), p AS (
    SELECT provider_id, provider_name,
        array_to_string(list_transform(string_split(lower(trim(specialty)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS provider_specialty,
        npi,
        array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS provider_city,
        upper(trim(state)) AS provider_state, ingested_at AS p_ingested
    FROM bronze_providers_load WHERE provider_id IS NOT NULL
)
SELECT c.claim_id, c.member_id, m.member_name, m.date_of_birth, m.gender, m.member_city, m.member_state, m.plan_id,
       c.provider_id, p.provider_name, p.provider_specialty, p.npi, p.provider_city, p.provider_state,
       c.sdate AS service_date, CAST(date_trunc('month', c.sdate) AS DATE) AS claim_month,
       c.diagnosis_code, c.procedure_code, upper(trim(c.claim_status)) AS claim_status,
       c.billed_amount, c.paid_amount,
       CAST(CAST(c.billed_amount AS DECIMAL(20,2)) - CAST(c.paid_amount AS DECIMAL(20,2)) AS DOUBLE) AS patient_responsibility,
       c.paid_amount >= 200 AS is_high_cost_claim,
       c.source_file, c.ingested_at,
       greatest(c.ingested_at, coalesce(m.m_ingested, TIMESTAMP '1900-01-01'), coalesce(p.p_ingested, TIMESTAMP '1900-01-01')) AS last_touched_at,
       c.record_source
FROM c LEFT JOIN m ON c.member_id = m.member_id LEFT JOIN p ON c.provider_id = p.provider_id
