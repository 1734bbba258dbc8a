WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)), INTERVAL 1 MONTH))::DATE AS m
  FROM claims
), known AS (
  SELECT m, c.*, row_number() OVER (PARTITION BY m, claim_id ORDER BY landed_at DESC, batch_file DESC) AS place
  FROM months JOIN claims c ON c.landed_at < m + INTERVAL 1 MONTH
  WHERE claim_id IS NOT NULL
), kept AS (
  SELECT m, member_id, provider_id, paid_amount::DECIMAL(20, 2) AS paid, date_trunc('month', try_strptime(service_date, '%Y-%m-%d'))::DATE AS s
  FROM known
  WHERE place = 1 AND member_id IS NOT NULL AND provider_id IS NOT NULL AND paid_amount >= 0
    AND regexp_full_match(service_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(service_date, '%Y-%m-%d') IS NOT NULL
), following AS (
  SELECT member_id, s, sum(paid) AS paid FROM kept WHERE m = (SELECT max(m) FROM months) GROUP BY ALL
), features AS (
  SELECT m, member_id, count(*) AS claims_12m, count(DISTINCT provider_id) AS providers_12m, count(*) FILTER (paid >= 200) AS high_cost_12m,
    sum(paid)::DOUBLE AS paid_12m, coalesce(sum(paid) FILTER (s > m - INTERVAL 3 MONTH), 0)::DOUBLE AS paid_3m
  FROM kept WHERE s <= m AND s > m - INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT f.m AS feature_month, f.member_id, claims_12m, providers_12m, high_cost_12m, paid_12m, paid_3m,
  CASE WHEN f.m < (SELECT max(m) FROM months) THEN coalesce(n.paid, 0)::DOUBLE END AS next_month_paid
FROM features f LEFT JOIN following n ON n.member_id = f.member_id AND n.s = f.m + INTERVAL 1 MONTH
