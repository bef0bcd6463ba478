SELECT user_id, username, email, created_at, city FROM shop_users ORDER BY user_id
