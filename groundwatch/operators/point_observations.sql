SELECT p.point_name, p.chainage, p.x_coord, p.y_coord,
       h.obs_date, h.period, h.settlement_rate, h.cumulative_settlement, h.remark
FROM monitor_points p
LEFT JOIN settlement_history h ON h.point_name = p.point_name
