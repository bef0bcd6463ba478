SELECT user_id, username, created_at, city FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.user_id)
