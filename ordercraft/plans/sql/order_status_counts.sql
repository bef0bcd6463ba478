SELECT lower(strip_accents(rtrim(status, ' '))) AS status_key, CAST(COUNT(*) AS BIGINT) AS order_rows,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM shop_orders GROUP BY 1
