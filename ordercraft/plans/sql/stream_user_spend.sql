SELECT user_id, CAST(COUNT(*) AS BIGINT) AS completed_orders, CAST(SUM(amount) AS DECIMAL(20,2)) AS completed_spend
FROM shop_orders WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' GROUP BY user_id
