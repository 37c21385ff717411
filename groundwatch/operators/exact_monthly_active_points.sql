SELECT strftime(obs_date, '%Y-%m') AS month, count(DISTINCT point_name) AS active_points
FROM settlement_history WHERE point_name IS NOT NULL AND obs_date IS NOT NULL
GROUP BY 1 ORDER BY 1
