SELECT point_name, obs_date, settlement_rate, CASE WHEN settlement_rate < 5 THEN '正常' WHEN settlement_rate >= 5 THEN '需关注' END AS remark_rule FROM settlement_history
