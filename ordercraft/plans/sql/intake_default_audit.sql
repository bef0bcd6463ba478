SELECT batch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (NOT coalesce(list_contains(present_fields, 'order_date'), false)) AS default_dates,
       COUNT(*) FILTER (NOT coalesce(list_contains(present_fields, 'status'), false)) AS default_statuses,
       COUNT(*) FILTER (NOT coalesce(list_contains(present_fields, 'amount'), false)) AS default_amounts
FROM order_intake GROUP BY batch_id
