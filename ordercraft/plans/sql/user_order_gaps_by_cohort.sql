WITH gaps AS (
  SELECT user_id, date_diff('day', LAG(order_date) OVER (PARTITION BY user_id ORDER BY order_date), order_date) AS gap
  FROM shop_orders
  WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date IS NOT NULL)
SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS cohort_month, COUNT(DISTINCT user_id) AS users,
       COUNT(*) AS gaps, CAST(MEDIAN(gap) AS DOUBLE) AS median_gap_days
FROM gaps JOIN shop_users u USING (user_id)
WHERE gap IS NOT NULL AND u.created_at IS NOT NULL GROUP BY 1
