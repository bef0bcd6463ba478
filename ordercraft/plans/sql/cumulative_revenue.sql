WITH d AS (
  SELECT CAST(order_date AS DATE) AS report_date, SUM(amount) AS daily_revenue
  FROM shop_orders
  WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date >= TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1)
SELECT report_date, CAST(daily_revenue AS DECIMAL(20,2)) AS daily_revenue,
       CAST(SUM(daily_revenue) OVER (ORDER BY report_date) AS DECIMAL(30,2)) AS cumulative_revenue
FROM d ORDER BY report_date
