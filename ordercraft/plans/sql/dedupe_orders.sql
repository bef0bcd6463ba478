SELECT DISTINCT order_id, user_id, order_date, status, amount FROM shop_orders
