WITH spend AS (
  SELECT user_id, SUM(amount) AS s FROM shop_orders
  WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' GROUP BY user_id),
pairs AS (
  SELECT lower(strip_accents(rtrim(u.city, ' '))) AS ck, lower(strip_accents(rtrim(u.username, ' '))) AS uk,
         MIN(u.city) AS city, MIN(u.username) AS username, SUM(sp.s) AS total_spent
  FROM spend sp JOIN shop_users u ON sp.user_id = u.user_id GROUP BY 1, 2)
SELECT city, username, CAST(total_spent AS DECIMAL(20,2)) AS total_spent,
       CAST(PERCENT_RANK() OVER (PARTITION BY ck ORDER BY total_spent ASC NULLS FIRST) AS DOUBLE) AS percentile_rank,
       CAST(NTILE(4) OVER (PARTITION BY ck ORDER BY total_spent ASC NULLS FIRST, username ASC NULLS FIRST) AS INTEGER) AS quartile
FROM pairs ORDER BY city NULLS FIRST, total_spent DESC NULLS LAST, username
