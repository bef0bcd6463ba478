SELECT date_trunc('hour', order_date) AS window_start, lower(strip_accents(rtrim(status, ' '))) AS status_key,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(amount) AS DECIMAL(20,2)) AS amount
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
