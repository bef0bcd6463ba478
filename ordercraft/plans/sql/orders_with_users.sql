SELECT o.order_id, u.username, o.order_date, o.status, o.amount
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
ORDER BY o.order_date DESC NULLS LAST, o.order_id
