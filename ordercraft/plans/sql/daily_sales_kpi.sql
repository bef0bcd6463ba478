WITH d AS (
  SELECT CAST(order_date AS DATE) AS report_date, COUNT(*) AS n, SUM(amount) AS s,
         COUNT(amount) AS c, CAST(SUM(amount) * 100 AS HUGEINT) AS cents
  FROM shop_orders WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed'
  GROUP BY 1)
SELECT report_date, CAST(n AS BIGINT) AS total_daily_orders, CAST(s AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN c > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + c) // (2 * c)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS average_order_value
FROM d ORDER BY report_date NULLS FIRST
