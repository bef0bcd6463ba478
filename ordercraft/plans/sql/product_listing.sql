SELECT product_id, name, price, description FROM shop_products ORDER BY product_id
