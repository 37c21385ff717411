SELECT 'monitor_points' AS table_name, count(*) AS row_count FROM monitor_points
UNION ALL SELECT 'settlement_history', count(*) FROM settlement_history
