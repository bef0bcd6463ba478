WITH arrived AS (
    SELECT batch_id, count(*) AS rows, max(received_at) AS latest FROM order_intake GROUP BY batch_id
)
SELECT coalesce(m.batch_id, a.batch_id) AS batch_id, m.row_count AS announced_rows, coalesce(a.rows, 0) AS received_rows,
       CASE WHEN m.batch_id IS NULL THEN 'unannounced' WHEN coalesce(a.rows, 0) = m.row_count THEN 'complete'
            WHEN coalesce(a.rows, 0) < m.row_count THEN 'short' ELSE 'over' END AS state,
       CASE WHEN coalesce(a.rows, 0) = m.row_count THEN greatest(m.received_at, coalesce(a.latest, m.received_at)) END AS completed_at
FROM intake_manifests m FULL JOIN arrived a USING (batch_id)
