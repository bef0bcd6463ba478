WITH f AS (
  SELECT user_id, MIN(order_date) AS first_order_date FROM shop_orders
  WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date IS NOT NULL GROUP BY 1)
SELECT u.user_id, u.created_at, f.first_order_date,
       CAST(date_diff('day', CAST(u.created_at AS DATE), CAST(f.first_order_date AS DATE)) AS INTEGER) AS days_to_first_order
FROM shop_users u JOIN f ON u.user_id = f.user_id WHERE u.created_at IS NOT NULL
