WITH v AS (
  SELECT 'shop_users' AS table_name, 'primary_key' AS rule, 'user_id' AS column_name, user_id AS row_key
  FROM shop_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_products', 'primary_key', 'product_id', product_id
  FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', 'primary_key', 'order_id', order_id
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_order_items', 'primary_key', 'order_item_id', order_item_id
  FROM shop_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_users', 'unique', 'username', u.user_id FROM shop_users u
  WHERE u.username IS NOT NULL AND lower(strip_accents(rtrim(u.username, ' '))) IN (
    SELECT lower(strip_accents(rtrim(username, ' '))) FROM shop_users WHERE username IS NOT NULL
    GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'shop_users', 'not_null', 'user_id', user_id FROM shop_users WHERE user_id IS NULL
  UNION ALL SELECT 'shop_users', 'not_null', 'username', user_id FROM shop_users WHERE username IS NULL
  UNION ALL SELECT 'shop_users', 'not_null', 'email', user_id FROM shop_users WHERE email IS NULL
  UNION ALL SELECT 'shop_products', 'not_null', 'product_id', product_id FROM shop_products WHERE product_id IS NULL
  UNION ALL SELECT 'shop_products', 'not_null', 'name', product_id FROM shop_products WHERE name IS NULL
  UNION ALL SELECT 'shop_products', 'not_null', 'price', product_id FROM shop_products WHERE price IS NULL
  UNION ALL SELECT 'shop_orders', 'not_null', 'order_id', order_id FROM shop_orders WHERE order_id IS NULL
  UNION ALL SELECT 'shop_orders', 'not_null', 'user_id', order_id FROM shop_orders WHERE user_id IS NULL
  UNION ALL SELECT 'shop_order_items', 'not_null', 'order_id', order_item_id FROM shop_order_items WHERE order_id IS NULL
  UNION ALL SELECT 'shop_order_items', 'not_null', 'product_id', order_item_id FROM shop_order_items WHERE product_id IS NULL
  UNION ALL SELECT 'shop_order_items', 'not_null', 'quantity', order_item_id FROM shop_order_items WHERE quantity IS NULL
  UNION ALL SELECT 'shop_order_items', 'not_null', 'unit_price', order_item_id FROM shop_order_items WHERE unit_price IS NULL
  UNION ALL SELECT 'shop_products', 'check', 'price', product_id FROM shop_products WHERE price <= 0
  UNION ALL SELECT 'shop_order_items', 'check', 'quantity', order_item_id FROM shop_order_items WHERE quantity <= 0
  UNION ALL SELECT 'shop_order_items', 'check', 'unit_price', order_item_id FROM shop_order_items WHERE unit_price <= 0
  UNION ALL SELECT 'shop_users', 'domain', 'username', user_id FROM shop_users WHERE length(username) > 50
  UNION ALL SELECT 'shop_users', 'domain', 'email', user_id FROM shop_users WHERE length(email) > 100
  UNION ALL SELECT 'shop_products', 'domain', 'name', product_id FROM shop_products WHERE length(name) > 255
  UNION ALL SELECT 'shop_orders', 'domain', 'status', order_id FROM shop_orders WHERE length(status) > 20
  UNION ALL SELECT 'shop_orders', 'foreign_key', 'user_id', o.order_id FROM shop_orders o
  WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
  UNION ALL SELECT 'shop_order_items', 'foreign_key', 'order_id', i.order_item_id FROM shop_order_items i
  WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
  UNION ALL SELECT 'shop_order_items', 'foreign_key', 'product_id', i.order_item_id FROM shop_order_items i
  WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id))
SELECT DISTINCT table_name, rule, column_name, CAST(row_key AS BIGINT) AS row_key FROM v
