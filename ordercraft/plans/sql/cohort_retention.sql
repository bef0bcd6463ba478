WITH c AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month
  FROM shop_users WHERE created_at IS NOT NULL),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS om FROM shop_orders
  WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date IS NOT NULL),
o AS (
  SELECT c.cohort_month, (year(a.om) - year(c.cohort_month)) * 12 + month(a.om) - month(c.cohort_month) AS off, a.user_id
  FROM a JOIN c ON a.user_id = c.user_id)
SELECT o.cohort_month, CAST(o.off AS INTEGER) AS month_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS active_users
FROM o JOIN s ON o.cohort_month = s.cohort_month WHERE o.off >= 0
GROUP BY o.cohort_month, o.off, s.cohort_size
