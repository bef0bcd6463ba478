SELECT r.request_id, r.table_name, r.target_key,
  CASE
    WHEN r.table_name = 'shop_users' AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = r.target_key) THEN 'missing'
    WHEN r.table_name = 'shop_products' AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = r.target_key) THEN 'missing'
    WHEN r.table_name = 'shop_orders' AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.target_key) THEN 'missing'
    WHEN r.table_name NOT IN ('shop_users', 'shop_products', 'shop_orders') THEN 'missing'
    WHEN r.table_name = 'shop_users' AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = r.target_key) THEN 'refused'
    WHEN r.table_name = 'shop_products' AND EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = r.target_key) THEN 'refused'
    ELSE 'deleted' END AS outcome,
  CAST(CASE WHEN r.table_name = 'shop_orders' AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.target_key)
       THEN (SELECT COUNT(*) FROM shop_order_items i WHERE i.order_id = r.target_key) ELSE 0 END AS BIGINT) AS lines_deleted
FROM delete_requests r
