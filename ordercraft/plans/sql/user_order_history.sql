SELECT order_id, order_date, status, amount FROM shop_orders WHERE user_id = 1
ORDER BY order_date NULLS FIRST, order_id
