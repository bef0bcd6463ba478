WITH t AS (
  SELECT product_id, unnest(regexp_extract_all(description, '[\p{L}\p{N}_]+')) AS raw
  FROM shop_products WHERE description IS NOT NULL),
w AS (SELECT product_id, lower(raw) AS term FROM t
      WHERE length(lower(raw)) BETWEEN 3 AND 84
        AND lower(raw) NOT IN ('about','are','com','for','from','how','that','the','this','was','what','when','where','who','will','with','und','www')),
p AS (SELECT term, product_id, COUNT(*) AS tf FROM w GROUP BY 1, 2),
d AS (SELECT term, COUNT(*) AS df FROM p GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM shop_products WHERE description IS NOT NULL),
qt AS (
  SELECT term_id, unnest(regexp_extract_all(query_text, '[\p{L}\p{N}_]+')) AS raw FROM search_terms),
q AS (SELECT DISTINCT term_id, lower(raw) AS term FROM qt
      WHERE length(lower(raw)) BETWEEN 3 AND 84
        AND lower(raw) NOT IN ('about','are','com','for','from','how','that','the','this','was','what','when','where','who','will','with','und','www'))
SELECT q.term_id, p.product_id, CAST(SUM(p.tf * power(log10(n.n / d.df), 2)) AS DOUBLE) AS score
FROM q JOIN p ON q.term = p.term JOIN d ON d.term = p.term CROSS JOIN n
GROUP BY q.term_id, p.product_id
