-- with: paid_development_triangle
WITH t AS (
  SELECT * FROM paid_development_triangle WHERE development_months >= 0
), factors AS (
  SELECT a.development_months AS d, CASE WHEN sum(a.paid_to_date) <> 0 THEN sum(b.paid_to_date) / sum(a.paid_to_date) ELSE 1 END AS factor
  FROM t a JOIN t b ON b.service_month = a.service_month AND b.development_months = a.development_months + 1
  GROUP BY ALL
), latest AS (
  SELECT service_month, development_months, paid_to_date,
    coalesce((SELECT product(factor) FROM factors WHERE d >= development_months), 1) AS factor_to_ultimate
  FROM t WHERE as_of_month = (SELECT max(as_of_month) FROM t)
)
SELECT *, round(paid_to_date * factor_to_ultimate, 2) AS projected_paid, round(projected_paid - paid_to_date, 2) AS reserve
FROM latest
