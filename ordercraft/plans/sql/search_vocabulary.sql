WITH t AS (
  SELECT product_id, unnest(regexp_extract_all(description, '[\p{L}\p{N}_]+')) AS raw
  FROM shop_products WHERE description IS NOT NULL),
w AS (SELECT product_id, lower(raw) AS term FROM t
      WHERE length(lower(raw)) BETWEEN 3 AND 84
        AND lower(raw) NOT IN ('about','are','com','for','from','how','that','the','this','was','what','when','where','who','will','with','und','www'))
SELECT term, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS doc_freq, CAST(COUNT(*) AS BIGINT) AS total_tf
FROM w GROUP BY term
