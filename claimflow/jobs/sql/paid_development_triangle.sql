WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)), INTERVAL 1 MONTH))::DATE AS as_of_month
  FROM claims
), known AS (
  SELECT as_of_month, c.*, row_number() OVER (PARTITION BY as_of_month, claim_id ORDER BY landed_at DESC, batch_file DESC) AS place
  FROM months JOIN claims c ON c.landed_at < as_of_month + INTERVAL 1 MONTH
  WHERE claim_id IS NOT NULL
), kept AS (
  SELECT as_of_month, date_trunc('month', try_strptime(service_date, '%Y-%m-%d'))::DATE AS service_month, paid_amount::DECIMAL(20, 2) AS paid
  FROM known
  WHERE place = 1 AND member_id IS NOT NULL AND provider_id IS NOT NULL AND paid_amount >= 0
    AND regexp_full_match(service_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(service_date, '%Y-%m-%d') IS NOT NULL
), starts AS (
  SELECT service_month, min(as_of_month) AS first FROM kept GROUP BY service_month
), filled AS (
  SELECT s.service_month, m.as_of_month, count(k.as_of_month) AS claims, coalesce(sum(k.paid), 0) AS paid
  FROM starts s JOIN months m ON m.as_of_month >= s.first
  LEFT JOIN kept k ON k.service_month = s.service_month AND k.as_of_month = m.as_of_month
  GROUP BY s.service_month, m.as_of_month
)
SELECT service_month, as_of_month, datediff('month', service_month, as_of_month) AS development_months, claims,
  paid::DOUBLE AS paid_to_date,
  (paid - coalesce(lag(paid) OVER (PARTITION BY service_month ORDER BY as_of_month), 0))::DOUBLE AS paid_change
FROM filled
