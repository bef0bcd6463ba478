SELECT user_id, username, email, created_at, city, CAST(created_at AS DATE) AS created_day
FROM shop_users
WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at < TIMESTAMP '2024-07-01 00:00:00'
