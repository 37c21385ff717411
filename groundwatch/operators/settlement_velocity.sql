WITH v AS (
    SELECT point_name, obs_date, CAST(obs_date - DATE '1970-01-01' AS DOUBLE) AS d, cumulative_settlement AS y
    FROM settlement_history
    WHERE point_name IS NOT NULL AND obs_date IS NOT NULL AND cumulative_settlement IS NOT NULL AND NOT isnan(cumulative_settlement)
)
SELECT point_name, count(*) AS readings, min(obs_date) AS first_date, max(obs_date) AS last_date,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, d) END AS slope_mm_per_day,
       CASE WHEN count(*) >= 2 THEN regr_r2(y, d) END AS r2
FROM v GROUP BY point_name
