WITH t AS (
  SELECT product_id, unnest(regexp_extract_all(description, '[\p{L}\p{N}_]+')) AS raw
  FROM shop_products WHERE description IS NOT NULL),
w AS (SELECT product_id, lower(raw) AS term FROM t),
hit AS (SELECT DISTINCT product_id FROM w WHERE term = 'wireless')
SELECT p.product_id, p.name, p.price, p.description FROM shop_products p JOIN hit ON p.product_id = hit.product_id
