WITH r AS (
  SELECT i.*, EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = i.user_id) AS known FROM order_intake i),
v AS (
  SELECT batch_id, intake_id, 'not_null' AS rule, 'user_id' AS column_name FROM r WHERE user_id IS NULL
  UNION ALL SELECT batch_id, intake_id, 'foreign_key', 'user_id' FROM r WHERE user_id IS NOT NULL AND NOT known
  UNION ALL SELECT batch_id, intake_id, 'domain', 'order_date' FROM r
  WHERE list_contains(present_fields, 'order_date') AND order_date IS NOT NULL AND NOT (
    regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
    AND try_strptime(replace(order_date, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL)
  UNION ALL SELECT batch_id, intake_id, 'domain', 'status' FROM r
  WHERE list_contains(present_fields, 'status') AND length(status) > 20
  UNION ALL SELECT batch_id, intake_id, 'domain', 'amount' FROM r
  WHERE list_contains(present_fields, 'amount') AND amount IS NOT NULL
    AND NOT regexp_full_match(trim(amount), '-?[0-9]{1,8}(\.[0-9]{1,2})?'))
SELECT batch_id, intake_id, rule, column_name FROM v
