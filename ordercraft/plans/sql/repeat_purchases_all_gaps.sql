WITH c AS (
  SELECT user_id, order_id, order_date, amount,
         ROW_NUMBER() OVER w AS seq, LAG(amount) OVER w AS pa, LAG(order_date) OVER w AS pd
  FROM shop_orders WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed'
  WINDOW w AS (PARTITION BY user_id ORDER BY order_date NULLS FIRST, order_id))
SELECT user_id, order_date, amount AS current_order_amount, pa AS previous_order_amount,
       pd AS previous_order_date, CAST(date_diff('day', CAST(pd AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS days_since_last_order
FROM c WHERE seq > 1
