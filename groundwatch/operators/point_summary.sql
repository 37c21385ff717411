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
SELECT p.point_name, p.chainage, coalesce(s.obs_count, 0) AS obs_count,
       CASE WHEN s.nc > 0 THEN sign(s.sc) * ((2 * abs(s.sc) + s.nc) // (2 * s.nc)) / 100.0 END AS avg_settlement,
       round(s.mx, 2) AS max_settlement,
       round(s.latest, 2) AS final_settlement
FROM monitor_points p LEFT JOIN stats s USING (point_name)
ORDER BY p.point_name
