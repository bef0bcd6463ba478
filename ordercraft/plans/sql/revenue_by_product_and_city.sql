WITH named AS (
  SELECT user_id, MIN(city) OVER (PARTITION BY lower(strip_accents(rtrim(city, ' ')))) AS city FROM shop_users),
done AS (
  SELECT DISTINCT order_id, user_id FROM shop_orders WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed')
SELECT i.product_id, n.city, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS revenue
FROM shop_order_items i JOIN done USING (order_id) JOIN named n USING (user_id)
GROUP BY i.product_id, n.city
