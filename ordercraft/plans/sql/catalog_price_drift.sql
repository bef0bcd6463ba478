WITH j AS (
  SELECT p.product_id, p.price, i.unit_price FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id),
a AS (
  SELECT product_id, price, COUNT(*) AS lines, CAST(SUM(unit_price) * 100 AS HUGEINT) AS cents,
         MIN(unit_price) AS mn, MAX(unit_price) AS mx,
         COUNT(*) FILTER (WHERE price IS NULL OR unit_price <> price) AS off
  FROM j GROUP BY product_id, price)
SELECT product_id, price, CAST(lines AS BIGINT) AS lines,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + lines) // (2 * lines)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_unit_price,
       mn AS min_unit_price, mx AS max_unit_price, CAST(off AS BIGINT) AS lines_off_catalog
FROM a
