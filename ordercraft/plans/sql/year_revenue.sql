SELECT CAST(COUNT(*) AS BIGINT) AS total_orders, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders
WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed'
  AND order_date >= TIMESTAMP '2026-01-01 00:00:00' AND order_date < TIMESTAMP '2027-01-01 00:00:00'
