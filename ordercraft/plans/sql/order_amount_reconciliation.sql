WITH t AS (
  SELECT order_id, SUM(CAST(quantity * unit_price AS DECIMAL(21,2))) AS line_total FROM shop_order_items GROUP BY 1),
h AS (SELECT DISTINCT order_id, amount FROM shop_orders)
SELECT h.order_id, h.amount, CAST(t.line_total AS DECIMAL(31,2)) AS line_total,
       CAST(h.amount - t.line_total AS DECIMAL(32,2)) AS difference
FROM h LEFT JOIN t ON h.order_id = t.order_id
WHERE h.amount IS NULL OR t.line_total IS NULL OR h.amount <> t.line_total
