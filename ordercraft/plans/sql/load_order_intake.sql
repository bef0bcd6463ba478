WITH r AS (
  SELECT i.*, EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = i.user_id) AS known FROM order_intake i),
bad AS (
  SELECT *, (user_id IS NULL OR NOT known
    OR (list_contains(present_fields, 'order_date') AND order_date IS NOT NULL AND NOT (
      regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND try_strptime(replace(order_date, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL))
    OR (list_contains(present_fields, 'status') AND length(status) > 20)
    OR (list_contains(present_fields, 'amount') AND amount IS NOT NULL
        AND NOT regexp_full_match(trim(amount), '-?[0-9]{1,8}(\.[0-9]{1,2})?'))) AS is_bad
  FROM r),
b AS (SELECT batch_id FROM bad GROUP BY 1 HAVING COUNT(*) FILTER (WHERE is_bad) = 0)
SELECT CAST((SELECT MAX(order_id) FROM shop_orders) + ROW_NUMBER() OVER (ORDER BY r.batch_id, r.intake_id) AS BIGINT) AS order_id,
       r.intake_id, r.batch_id, r.user_id,
       CASE WHEN list_contains(present_fields, 'order_date')
            THEN CAST(try_strptime(replace(order_date, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMP)
            ELSE received_at END AS order_date,
       CASE WHEN list_contains(present_fields, 'status') THEN status ELSE 'pending' END AS status,
       CASE WHEN list_contains(present_fields, 'amount') THEN CAST(trim(amount) AS DECIMAL(10,2)) END AS amount
FROM r JOIN b ON r.batch_id = b.batch_id
