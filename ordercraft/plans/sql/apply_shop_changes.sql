WITH moved AS ({upsert_user_cities}),
outcome AS ({apply_delete_requests}),
gone AS (SELECT DISTINCT table_name, target_key FROM outcome WHERE outcome = 'deleted'),
loaded AS (
    WITH shop_users AS (
        SELECT * FROM moved WHERE user_id NOT IN (SELECT target_key FROM gone WHERE table_name = 'shop_users'))
    SELECT * FROM ({load_order_intake})
), before AS (
    SELECT 'shop_users' AS table_name, user_id AS row_key, hash(username, email, created_at, city) AS content FROM shop_users
    UNION SELECT 'shop_products', product_id, 0 FROM shop_products
    UNION SELECT 'shop_orders', order_id, 0 FROM shop_orders
    UNION SELECT 'shop_order_items', order_item_id, 0 FROM shop_order_items
), after AS (
    SELECT 'shop_users' AS table_name, user_id AS row_key, hash(username, email, created_at, city) AS content FROM moved
    UNION SELECT 'shop_products', product_id, 0 FROM shop_products
    UNION SELECT 'shop_orders', order_id, 0 FROM shop_orders
    UNION SELECT 'shop_orders', order_id, 0 FROM loaded
    UNION SELECT 'shop_order_items', order_item_id, 0 FROM shop_order_items
        WHERE order_id NOT IN (SELECT target_key FROM gone WHERE table_name = 'shop_orders')
), kept AS (SELECT a.* FROM after a LEFT JOIN gone g ON g.table_name = a.table_name AND g.target_key = a.row_key WHERE g.target_key IS NULL)
SELECT coalesce(b.table_name, k.table_name) AS table_name, coalesce(b.row_key, k.row_key) AS row_key,
       CASE WHEN b.row_key IS NULL THEN 'added' WHEN k.row_key IS NULL THEN 'deleted' ELSE 'changed' END AS change
FROM before b FULL JOIN kept k ON k.table_name = b.table_name AND k.row_key = b.row_key
WHERE b.row_key IS NULL OR k.row_key IS NULL OR b.content <> k.content
