WITH sent AS (
  SELECT DISTINCT * FROM members WHERE member_id IS NOT NULL
), compared AS (
  SELECT *, row(full_name, date_of_birth, gender, city, state, plan_id)::VARCHAR AS content,
    lag(row(full_name, date_of_birth, gender, city, state, plan_id)::VARCHAR) OVER (PARTITION BY member_id ORDER BY landed_at, batch_file) AS before
  FROM sent
)
SELECT member_id, row_number() OVER files AS version, full_name, date_of_birth, gender, city, state, plan_id,
  landed_at AS valid_from, lead(landed_at) OVER files AS valid_to, lead(landed_at) OVER files IS NULL AS is_current
FROM compared WHERE content IS DISTINCT FROM before
WINDOW files AS (PARTITION BY member_id ORDER BY landed_at, batch_file)
