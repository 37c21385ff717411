SELECT obs_date, cumulative_settlement, settlement_rate
FROM settlement_history
WHERE point_name = 'GNSS-01'
ORDER BY obs_date
