WITH users AS (
    SELECT user_id, username, coalesce(username IS NULL OR email IS NULL OR length(username) > 50
           OR length(email) > 100 OR length(city) > 50, false) AS bad
    FROM (SELECT DISTINCT * FROM shop_users)
), good_users AS (
    SELECT min(user_id) AS user_id FROM users WHERE NOT bad GROUP BY lower(strip_accents(rtrim(username, ' ')))
), products AS (
    SELECT product_id, coalesce(name IS NULL OR price IS NULL OR price <= 0 OR length(name) > 255, false) AS bad
    FROM (SELECT DISTINCT * FROM shop_products)
), orders AS (
    SELECT order_id, CASE WHEN length(status) > 20 THEN 'rule'
                          WHEN user_id NOT IN (SELECT user_id FROM good_users) THEN 'parent' END AS reason
    FROM (SELECT DISTINCT * FROM shop_orders)
), items AS (
    SELECT order_item_id, CASE WHEN quantity <= 0 OR unit_price <= 0 THEN 'rule'
                               WHEN order_id NOT IN (SELECT order_id FROM orders WHERE reason IS NULL)
                                 OR product_id NOT IN (SELECT product_id FROM products WHERE NOT bad) THEN 'parent' END AS reason
    FROM (SELECT DISTINCT * FROM shop_order_items)
)
SELECT 'shop_users' AS table_name, user_id AS row_key, 'rule' AS reason
FROM users WHERE user_id NOT IN (SELECT user_id FROM good_users)
UNION ALL SELECT 'shop_products', product_id, 'rule' FROM products WHERE bad
UNION ALL SELECT 'shop_orders', order_id, reason FROM orders WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_order_items', order_item_id, reason FROM items WHERE reason IS NOT NULL
