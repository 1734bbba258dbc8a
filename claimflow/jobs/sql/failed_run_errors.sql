WITH r AS (SELECT DISTINCT ON (run_id) * FROM pipeline_runs),
s AS (SELECT run_id, status AS run_status, unnest(stages) AS st FROM r)
SELECT run_id, run_status, st.stage AS stage, st.started_at AS stage_started_at, unnest(st.errors) AS error
FROM s
