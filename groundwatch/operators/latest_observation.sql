SELECT point_name, obs_date, period, settlement_rate, cumulative_settlement, remark
FROM settlement_history
WHERE point_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY point_name ORDER BY obs_date DESC, id DESC) = 1
