WITH read AS (
    SELECT p.road_id, h.point_name, h.obs_date, strftime(h.obs_date, '%Y-%m') AS month, h.settlement_rate AS rate,
           CASE WHEN NOT isnan(h.cumulative_settlement) THEN h.cumulative_settlement END AS mm
    FROM settlement_history h JOIN monitor_points p USING (point_name)
), firsts AS (
    SELECT point_name, min(month) FILTER (WHERE round(CAST(mm AS DECIMAL(28, 10)), 2) >= 45) AS medium,
           min(month) FILTER (WHERE round(CAST(mm AS DECIMAL(28, 10)), 2) >= 50) AS high
    FROM read GROUP BY point_name
)
SELECT road_id, month, any_value(r.name) AS name, count(DISTINCT point_name) AS points_read, count(*) AS readings,
       count(*) FILTER (WHERE rate >= 5 AND NOT isnan(rate)) AS attention_readings, max(mm) AS max_settlement,
       count(DISTINCT point_name) FILTER (WHERE medium = month) AS newly_medium,
       count(DISTINCT point_name) FILTER (WHERE high = month) AS newly_high
FROM read JOIN firsts USING (point_name) LEFT JOIN road_network r USING (road_id)
GROUP BY road_id, month
