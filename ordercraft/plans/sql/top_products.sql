WITH s AS (
  SELECT product_id, SUM(quantity) AS q, SUM(CAST(quantity * unit_price AS DECIMAL(21,2))) AS r
  FROM shop_order_items GROUP BY product_id)
SELECT p.product_id, p.name, p.price, CAST(s.q AS BIGINT) AS total_quantity_sold,
       CAST(s.r AS DECIMAL(31,2)) AS total_revenue
FROM shop_products p JOIN s ON p.product_id = s.product_id
ORDER BY total_revenue DESC, p.product_id
