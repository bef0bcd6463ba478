WITH s AS (SELECT city, COUNT(*) AS users FROM shop_users WHERE city IS NOT NULL GROUP BY city)
SELECT city, MIN(city) OVER g AS canonical, CAST(users AS BIGINT) AS users,
       CAST(SUM(users) OVER g AS BIGINT) AS group_users
FROM s WINDOW g AS (PARTITION BY lower(strip_accents(rtrim(city, ' '))))
