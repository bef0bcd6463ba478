SELECT order_id, user_id, order_date, status, amount, CAST(order_date AS DATE) AS order_day
FROM shop_orders
WHERE order_date >= TIMESTAMP '2025-01-01 00:00:00' AND order_date < TIMESTAMP '2025-04-01 00:00:00'
