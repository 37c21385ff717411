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
), lv AS (
    SELECT CASE WHEN coalesce(round(s.mx, 2), 0.0) >= 50 THEN 'high' WHEN coalesce(round(s.mx, 2), 0.0) >= 45 THEN 'medium' ELSE 'low' END AS risk_level
    FROM monitor_points p LEFT JOIN stats s USING (point_name)
), levels(risk_level, i) AS (VALUES ('low', 0), ('medium', 1), ('high', 2))
SELECT l.risk_level, count(lv.risk_level) AS points,
       coalesce(count(lv.risk_level) / nullif((SELECT count(*) FROM monitor_points), 0), 0.0) AS share
FROM levels l LEFT JOIN lv USING (risk_level)
GROUP BY l.risk_level, l.i ORDER BY l.i
