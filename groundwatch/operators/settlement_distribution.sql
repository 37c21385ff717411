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
), v AS (
    SELECT CAST(round(s.mx * 100) AS BIGINT) AS c
    FROM monitor_points p JOIN stats s USING (point_name)
    WHERE s.mx IS NOT NULL
)
SELECT count(*) AS points,
       CASE WHEN count(*) > 0 THEN sign(sum(c)) * ((2 * abs(sum(c)) + count(*)) // (2 * count(*))) / 100.0 END AS mean_max,
       min(c) / 100.0 AS min_max,
       max(c) / 100.0 AS max_max,
       (max(c) - min(c)) / 100.0 AS range_mm,
       count(*) FILTER (WHERE c >= 3500 AND c <= 4200) AS band_35_42,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE c >= 3500 AND c <= 4200)) / count(*) END AS share_35_42,
       count(*) FILTER (WHERE c > 4500) AS above_45,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE c > 4500)) / count(*) END AS share_above_45
FROM v
