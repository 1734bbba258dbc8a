-- with: silver_member_claims
WITH places AS (
  SELECT s.claim_id, m.plan_id, upper(trim(m.state)) AS state,
    row_number() OVER (PARTITION BY s.claim_id ORDER BY
      CASE WHEN s.service_date IS NULL OR m.landed_at::DATE <= s.service_date THEN 0 ELSE 1 END,
      CASE WHEN s.service_date IS NULL OR m.landed_at::DATE <= s.service_date THEN -epoch(m.landed_at) ELSE epoch(m.landed_at) END,
      CASE WHEN s.service_date IS NULL OR m.landed_at::DATE <= s.service_date THEN -file_place ELSE file_place END) AS place
  FROM silver_member_claims s
  JOIN (SELECT *, dense_rank() OVER (ORDER BY batch_file)::INT AS file_place FROM members) m USING (member_id)
)
SELECT s.claim_id, s.member_id, s.service_date, s.paid_amount, p.plan_id AS service_plan_id, p.state AS service_state,
  s.plan_id AS current_plan_id, s.member_state AS current_state
FROM silver_member_claims s LEFT JOIN places p ON p.claim_id = s.claim_id AND p.place = 1
