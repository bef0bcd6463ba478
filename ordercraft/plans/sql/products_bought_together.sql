WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
sold AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pair AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, rank, companion_id, orders,
       orders * (SELECT count(DISTINCT order_id) FROM held)
       / (SELECT n FROM sold s WHERE s.product_id = p.product_id)
       / (SELECT n FROM sold s WHERE s.product_id = p.companion_id) AS lift
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id)::int AS rank FROM pair) p
WHERE rank <= 5
