SELECT product_id, name, price FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = p.product_id)
