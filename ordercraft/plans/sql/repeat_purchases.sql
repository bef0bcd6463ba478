WITH c AS (
  SELECT user_id, order_id, order_date, amount,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date NULLS FIRST, order_id) AS seq
  FROM shop_orders WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed'),
r AS (
  SELECT *, LAG(amount) OVER w AS pa, LAG(order_date) OVER w AS pd
  FROM c WHERE seq > 1 WINDOW w AS (PARTITION BY user_id ORDER BY order_date NULLS FIRST, order_id, seq))
SELECT user_id, order_date, amount AS current_order_amount, pa AS previous_order_amount,
       pd AS previous_order_date, CAST(date_diff('day', CAST(pd AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS days_since_last_order
FROM r ORDER BY user_id, order_date NULLS FIRST, order_id
