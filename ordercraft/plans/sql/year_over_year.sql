WITH monthly AS (
  SELECT month(order_date) AS month, year(order_date) AS year, SUM(amount) AS revenue
  FROM shop_orders WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' GROUP BY ALL),
latest AS (SELECT month, list(revenue ORDER BY year DESC NULLS LAST) AS years FROM monthly GROUP BY month)
SELECT CAST(month AS INTEGER) AS month,
       CAST(years[1] AS DECIMAL(20,2)) AS current_year,
       CAST(years[2] AS DECIMAL(20,2)) AS previous_year,
       CAST(years[1] - years[2] AS DECIMAL(21,2)) AS revenue_growth
FROM latest ORDER BY month NULLS FIRST
