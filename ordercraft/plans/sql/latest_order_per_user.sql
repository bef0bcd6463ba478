SELECT order_id, user_id, order_date, status, amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date DESC NULLS LAST, order_id DESC) AS rk
  FROM shop_orders) WHERE rk = 1
