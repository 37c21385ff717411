WITH stats AS (
    SELECT point_name,
           count(*) AS obs_count,
           sum(CAST(round(cumulative_settlement * 100) AS BIGINT)) AS sc,
           count(cumulative_settlement) AS nc,
           max(cumulative_settlement) AS mx,
           min(cumulative_settlement) AS mn,
           arg_max_null(cumulative_settlement, {'d': obs_date, 'i': id}) AS latest
    FROM settlement_history
    WHERE point_name IS NOT NULL
    GROUP BY point_name
)
SELECT p.point_name,
       '测点' || p.point_name || '，里程' || coalesce(p.chainage, '暂无数据') || '；观测期数' || CAST(coalesce(s.obs_count, 0) AS VARCHAR)
       || '；平均沉降' || coalesce(regexp_replace(CAST(CAST(CASE WHEN s.nc > 0 THEN sign(s.sc) * ((2 * abs(s.sc) + s.nc) // (2 * s.nc)) / 100.0 END AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1') || 'mm', '暂无数据') || '；最大沉降' || coalesce(regexp_replace(CAST(CAST(round(s.mx, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1') || 'mm', '暂无数据') || '；期末沉降' || coalesce(regexp_replace(CAST(CAST(round(s.latest, 2) AS DECIMAL(38,2)) AS VARCHAR), '(\.\d)0$', '\1') || 'mm', '暂无数据') || '。' AS summary
FROM monitor_points p LEFT JOIN stats s USING (point_name)
