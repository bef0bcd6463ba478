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
b AS (SELECT batch_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_bad) AS nb FROM bad GROUP BY 1),
acc AS (
  SELECT r.batch_id, r.intake_id,
         (SELECT MAX(order_id) FROM shop_orders) + ROW_NUMBER() OVER (ORDER BY r.batch_id, r.intake_id) AS order_id
  FROM r JOIN b ON r.batch_id = b.batch_id WHERE b.nb = 0)
SELECT b.batch_id, CAST(b.n AS BIGINT) AS rows, CAST(b.nb AS BIGINT) AS bad_rows, b.nb = 0 AS accepted,
       CAST(MIN(acc.order_id) AS BIGINT) AS first_order_id, CAST(MAX(acc.order_id) AS BIGINT) AS last_order_id
FROM b LEFT JOIN acc ON b.batch_id = acc.batch_id GROUP BY b.batch_id, b.n, b.nb
