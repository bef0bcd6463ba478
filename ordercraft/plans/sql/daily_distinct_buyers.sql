SELECT CAST(order_date AS DATE) AS report_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM shop_orders
WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date IS NOT NULL
GROUP BY 1
