WITH a AS (
  SELECT user_id, COUNT(DISTINCT order_id) AS t,
         COUNT(*) FILTER (WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed') AS c,
         SUM(amount) FILTER (WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed') AS s,
         MIN(order_date) FILTER (WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed') AS f,
         MAX(order_date) FILTER (WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed') AS l
  FROM shop_orders GROUP BY user_id)
SELECT u.user_id, u.username, u.city, CAST(COALESCE(a.t, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(a.c, 0) AS BIGINT) AS completed_orders,
       CAST(COALESCE(a.s, 0) AS DECIMAL(20,2)) AS completed_spend,
       a.f AS first_order_date, a.l AS last_order_date
FROM shop_users u LEFT JOIN a ON u.user_id = a.user_id
