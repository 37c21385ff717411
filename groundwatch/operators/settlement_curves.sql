WITH chosen AS (
    SELECT point_name, chainage FROM monitor_points ORDER BY point_name LIMIT 6
)
SELECT c.point_name,
       c.point_name || ' (' || coalesce(c.chainage, 'None') || ')' AS title,
       h.obs_date,
       strftime(h.obs_date, '%Y-%m') AS month_label,
       h.cumulative_settlement,
       arg_max_null(h.cumulative_settlement, {'d': h.obs_date, 'i': h.id}) OVER (PARTITION BY c.point_name) AS final_settlement
FROM chosen c JOIN settlement_history h ON h.point_name = c.point_name
ORDER BY c.point_name, h.obs_date
