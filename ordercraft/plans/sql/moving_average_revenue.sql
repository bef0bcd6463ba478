WITH d AS (
  SELECT CAST(order_date AS DATE) AS report_date, SUM(amount) AS daily_revenue
  FROM shop_orders WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' GROUP BY 1),
w AS (
  SELECT report_date, daily_revenue,
         CAST(SUM(daily_revenue) OVER f * 100 AS HUGEINT) AS cents, COUNT(daily_revenue) OVER f AS c
  FROM d WINDOW f AS (ORDER BY report_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT report_date, CAST(daily_revenue AS DECIMAL(20,2)) AS daily_revenue,
       CASE WHEN c > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + c) // (2 * c)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6)) END AS moving_avg_7day
FROM w ORDER BY report_date NULLS FIRST
