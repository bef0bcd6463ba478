WITH d AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_date IS NOT NULL),
m AS (
  SELECT year(d.order_date) AS y, month(d.order_date) AS mo, i.product_id,
         SUM(i.quantity) AS units, SUM(CAST(i.quantity * i.unit_price AS DECIMAL(21,2))) AS revenue
  FROM shop_order_items i JOIN d ON i.order_id = d.order_id GROUP BY 1, 2, 3),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY y, mo ORDER BY revenue DESC) AS rk FROM m)
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, product_id,
       CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(31,2)) AS revenue, CAST(rk AS INTEGER) AS revenue_rank
FROM r WHERE rk <= 3
