SELECT CAST(order_date AS DATE) AS report_date, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DOUBLE) AS median_amount
FROM shop_orders
WHERE lower(strip_accents(rtrim(status, ' '))) = 'completed' AND order_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1
