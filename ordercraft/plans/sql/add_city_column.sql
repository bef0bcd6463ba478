SELECT user_id, username, email, created_at, 'Unknown' AS city FROM shop_users
