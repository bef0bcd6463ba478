SELECT 'Total Users' AS metric, CAST(COUNT(*) AS BIGINT) AS count FROM shop_users
UNION ALL SELECT 'Total Products', COUNT(*) FROM shop_products
UNION ALL SELECT 'Total Orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'Total Order Items', COUNT(*) FROM shop_order_items
UNION ALL SELECT 'Orders with Users', COUNT(DISTINCT user_id) FROM shop_orders
UNION ALL SELECT 'Order Items with Products', COUNT(DISTINCT product_id) FROM shop_order_items
