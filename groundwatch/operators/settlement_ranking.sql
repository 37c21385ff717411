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
SELECT CAST(row_number() OVER (ORDER BY round(s.mx, 2) ASC NULLS LAST, p.point_name) - 1 AS INTEGER) AS position,
       p.point_name,
       round(s.mx, 2) AS max_settlement,
       CASE WHEN s.mx IS NOT NULL THEN printf('%.1f', round(s.mx, 2)) END AS label
FROM monitor_points p LEFT JOIN stats s USING (point_name)
