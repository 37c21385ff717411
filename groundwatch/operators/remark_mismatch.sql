SELECT point_name, obs_date, settlement_rate, remark, CASE WHEN settlement_rate < 5 THEN '正常' WHEN settlement_rate >= 5 THEN '需关注' END AS expected_remark
FROM settlement_history WHERE remark IS DISTINCT FROM (CASE WHEN settlement_rate < 5 THEN '正常' WHEN settlement_rate >= 5 THEN '需关注' END)
