WITH t AS (
  SELECT product_id, unnest(regexp_extract_all(description, '[\p{L}\p{N}_]+')) AS raw
  FROM shop_products WHERE description IS NOT NULL),
w AS (SELECT product_id, lower(raw) AS term FROM t)
SELECT term, product_id, CAST(COUNT(*) AS BIGINT) AS tf FROM w
WHERE length(term) BETWEEN 3 AND 84
  AND term NOT IN ('about','are','com','for','from','how','that','the','this','was','what','when','where','who','will','with','und','www')
GROUP BY term, product_id
