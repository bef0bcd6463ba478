WITH totals AS (
  SELECT user_id, COUNT(DISTINCT order_id) AS n, SUM(amount) AS spent FROM shop_orders GROUP BY user_id)
SELECT u.user_id, u.username,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(t.spent, 0) AS DECIMAL(20,2)) AS total_spent
FROM shop_users u LEFT JOIN totals t USING (user_id)
ORDER BY total_spent DESC, user_id
