SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(SUM(CAST(quantity * unit_price AS DECIMAL(21,2))) AS DECIMAL(31,2)) AS total_revenue
FROM shop_order_items GROUP BY product_id
