WITH RECURSIVE v AS (
    SELECT user_id, 'e' || lower(strip_accents(rtrim(email, ' '))) AS value FROM shop_users WHERE rtrim(email, ' ') <> ''
    UNION ALL
    SELECT user_id, 'u' || lower(strip_accents(rtrim(username, ' '))) FROM shop_users WHERE rtrim(username, ' ') <> ''
), link AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM v a JOIN v b ON a.value = b.value AND a.user_id <> b.user_id
), reach AS (
    SELECT a AS user_id, b AS other FROM link
    UNION
    SELECT r.user_id, l.b FROM reach r JOIN link l ON l.a = r.other
), grouped AS (
    SELECT user_id, least(user_id, min(other)) AS group_id FROM reach GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM grouped
