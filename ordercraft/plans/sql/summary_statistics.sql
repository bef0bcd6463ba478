WITH o AS (
  SELECT COUNT(*) AS n, SUM(amount) FILTER (WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed') AS s,
         COUNT(amount) FILTER (WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed') AS c,
         CAST(SUM(amount) FILTER (WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed') * 100 AS HUGEINT) AS cents
  FROM shop_orders)
SELECT 'shop' AS database_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM shop_users) AS total_users,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM shop_products) AS total_products,
       CAST(o.n AS BIGINT) AS total_orders,
       (SELECT CAST(COUNT(DISTINCT lower(strip_accents(rtrim(city, ' ')))) AS BIGINT) FROM shop_users) AS total_cities,
       CAST(o.s AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN o.c > 0 THEN CAST(CAST(sign(o.cents) * ((2 * abs(o.cents) * 10000 + o.c) // (2 * o.c)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) END AS avg_order_value
FROM o
