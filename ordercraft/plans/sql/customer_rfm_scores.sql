WITH b AS (
    SELECT user_id, max(order_date::date) AS last, count(*) AS orders,
           coalesce(sum(amount), 0)::decimal(20, 2) AS spend
    FROM shop_orders
    WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, date_diff('day', last, max(last) OVER ())::int AS recency_days, orders, spend,
       (1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER ())::int AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::int AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::int AS monetary_score
FROM b
