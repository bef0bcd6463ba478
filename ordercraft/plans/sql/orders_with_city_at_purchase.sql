SELECT o.order_id, o.user_id, o.order_date, o.amount,
       CASE WHEN o.order_date IS NULL OR u.user_id IS NULL THEN NULL
            WHEN c.update_id IS NULL THEN u.city ELSE c.city END AS city
FROM (SELECT *, row_number() OVER () AS n FROM shop_orders) o
LEFT JOIN shop_users u ON u.user_id = o.user_id
LEFT JOIN city_updates c ON c.user_id = o.user_id AND c.updated_at <= o.order_date
QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY c.updated_at DESC NULLS LAST, c.update_id DESC) = 1
