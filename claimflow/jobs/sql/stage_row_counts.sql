WITH r AS (SELECT DISTINCT ON (run_id) * FROM pipeline_runs),
s AS (SELECT unnest(stages, recursive := true) FROM r)
SELECT stage, CAST(count(*) AS BIGINT) AS runs, CAST(sum(records_in) AS BIGINT) AS records_in,
       CAST(sum(records_out) AS BIGINT) AS records_out,
       CAST(coalesce(sum(CASE WHEN records_in IS NOT NULL AND records_out IS NOT NULL THEN greatest(0, records_in - records_out) END), 0) AS BIGINT) AS records_dropped,
       CAST(count(*) FILTER (WHERE status = 'failed' OR error_count > 0) AS BIGINT) AS failed_stages
FROM s GROUP BY stage
