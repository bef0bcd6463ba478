SELECT o.order_id, u.username, p.name AS product_name, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS subtotal
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_users u ON o.user_id = u.user_id
JOIN shop_products p ON i.product_id = p.product_id
ORDER BY o.order_id DESC, i.order_item_id
