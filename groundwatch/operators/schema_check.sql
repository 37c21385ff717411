WITH req(dataset, column_name) AS (VALUES
    ('point_feed', 'point_name'), ('point_feed', 'chainage'), ('point_feed', 'x_coord'),
    ('point_feed', 'y_coord'), ('point_feed', 'h_initial'), ('point_feed', 'point_type'),
    ('reading_feed', 'point_name'), ('reading_feed', 'obs_date'), ('reading_feed', 'period'),
    ('reading_feed', 'settlement_rate'), ('reading_feed', 'cumulative_settlement'), ('reading_feed', 'remark')),
have AS (
    SELECT table_name AS dataset, column_name FROM information_schema.columns
    WHERE table_name IN ('point_feed', 'reading_feed')
)
SELECT coalesce(h.dataset, r.dataset) AS dataset, coalesce(h.column_name, r.column_name) AS column_name,
       CASE WHEN h.column_name IS NULL THEN 'absent'
            WHEN h.column_name IN ('batch_id', 'line_no', 'received_at') THEN 'lineage'
            WHEN r.column_name IS NOT NULL THEN 'present' ELSE 'extra' END AS status
FROM have h FULL OUTER JOIN req r ON h.dataset = r.dataset AND h.column_name = r.column_name
