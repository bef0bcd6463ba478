SELECT 'shop_users' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_count FROM shop_users
UNION ALL SELECT 'shop_users', 'username', COUNT(*), COUNT(*) - COUNT(username), COUNT(DISTINCT username) FROM shop_users
UNION ALL SELECT 'shop_users', 'city', COUNT(*), COUNT(*) - COUNT(city), COUNT(DISTINCT city) FROM shop_users
UNION ALL SELECT 'shop_products', 'product_id', COUNT(*), COUNT(*) - COUNT(product_id), COUNT(DISTINCT product_id) FROM shop_products
UNION ALL SELECT 'shop_orders', 'order_id', COUNT(*), COUNT(*) - COUNT(order_id), COUNT(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'user_id', COUNT(*), COUNT(*) - COUNT(user_id), COUNT(DISTINCT user_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_date', COUNT(*), COUNT(*) - COUNT(order_date), COUNT(DISTINCT order_date) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'status', COUNT(*), COUNT(*) - COUNT(status), COUNT(DISTINCT status) FROM shop_orders
UNION ALL SELECT 'shop_order_items', 'order_id', COUNT(*), COUNT(*) - COUNT(order_id), COUNT(DISTINCT order_id) FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'product_id', COUNT(*), COUNT(*) - COUNT(product_id), COUNT(DISTINCT product_id) FROM shop_order_items
