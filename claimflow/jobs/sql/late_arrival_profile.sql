WITH v AS (
    SELECT claim_id, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
           CAST(date_trunc('month', CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE)) AS DATE) AS service_month
    FROM claims WHERE regexp_full_match(service_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(service_date, '%Y-%m-%d') IS NOT NULL
)
SELECT landed_month, service_month,
       CAST((year(landed_month) - year(service_month)) * 12 + month(landed_month) - month(service_month) AS BIGINT) AS months_late,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT claim_id) AS BIGINT) AS distinct_claims
FROM v GROUP BY landed_month, service_month
