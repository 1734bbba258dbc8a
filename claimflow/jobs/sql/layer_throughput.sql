WITH r AS (SELECT DISTINCT ON (run_id) * FROM pipeline_runs),
s AS (SELECT unnest(stages, recursive := true) FROM r)
SELECT split_part(stage, '.', 1) AS layer, CAST(count(*) AS BIGINT) AS stages, sum(duration_seconds) AS seconds,
       CAST(sum(records_out) AS BIGINT) AS records, 1000.0 * sum(duration_seconds) / sum(records_out) AS seconds_per_1000
FROM s WHERE duration_seconds IS NOT NULL AND records_out > 0 GROUP BY 1
