SELECT member_id, plan_id, full_name, date_of_birth, gender, city, state, batch_file, landed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY member_id, plan_id, CASE WHEN member_id IS NULL OR plan_id IS NULL
      THEN row(member_id, plan_id, full_name, date_of_birth, gender, city, state)::VARCHAR END
    ORDER BY landed_at DESC, batch_file DESC) AS place
  FROM members
)
WHERE place = 1
