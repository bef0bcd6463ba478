WITH c AS (
  SELECT order_date, LAG(order_date) OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS pd,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS seq
  FROM shop_orders
  WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date IS NOT NULL)
SELECT CAST(date_diff('day', CAST(pd AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS gap_days,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM c WHERE seq > 1 GROUP BY 1
