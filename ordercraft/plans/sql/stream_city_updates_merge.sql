WITH w AS (
  SELECT user_id, city FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) AS rk
    FROM city_updates) WHERE rk = 1)
SELECT u.user_id, u.username, u.email, u.created_at,
       CASE WHEN w.user_id IS NOT NULL THEN w.city ELSE u.city END AS city
FROM shop_users u LEFT JOIN w ON u.user_id = w.user_id
