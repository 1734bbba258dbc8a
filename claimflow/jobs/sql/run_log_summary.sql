WITH r AS (SELECT DISTINCT ON (run_id) * FROM pipeline_runs)
SELECT run_id, layer, started_at, finished_at, status,
       CAST(coalesce(list_sum(list_transform(stages, lambda s: coalesce(s.records_out, 0))), 0) AS BIGINT) AS total_records_processed,
       CAST(coalesce(list_sum(list_transform(stages, lambda s: coalesce(s.error_count, 0))), 0) AS BIGINT) AS total_errors,
       round(coalesce(list_sum(list_transform(stages, lambda s: coalesce(s.duration_seconds, 0.0))), 0.0), 3) AS total_duration_seconds
FROM r ORDER BY started_at DESC, run_id DESC LIMIT 10
