WITH valued AS (
    SELECT point_name, obs_date, CAST(cumulative_settlement AS DECIMAL(28, 10)) AS v, cumulative_settlement AS mm, id
    FROM settlement_history
    WHERE point_name IS NOT NULL AND cumulative_settlement IS NOT NULL AND NOT isnan(cumulative_settlement)
), ends AS (
    SELECT point_name, min(obs_date) AS first_date, max(obs_date) AS last_date,
           arg_min(v, (obs_date, id)) AS s0, arg_max(mm, (obs_date, id)) AS latest_mm
    FROM valued GROUP BY point_name
), fitted AS (
    SELECT point_name, CAST(obs_date - first_date AS DOUBLE) AS t, (obs_date - first_date) / CAST(v - s0 AS DOUBLE) AS y
    FROM valued JOIN ends USING (point_name) WHERE obs_date > first_date AND v > s0
), lines AS (
    SELECT point_name, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept, avg(y) AS mean
    FROM fitted GROUP BY point_name
), forecasts AS (
    SELECT p.point_name, latest_mm, coalesce(n, 0) AS fitted_readings,
           CASE WHEN n >= 3 THEN CAST(s0 AS DOUBLE) + (last_date - first_date + 90)
                / CASE WHEN slope < 0 THEN mean ELSE intercept + slope * (last_date - first_date + 90) END END AS forecast_mm
    FROM monitor_points p LEFT JOIN ends USING (point_name) LEFT JOIN lines USING (point_name)
)
SELECT *, CASE WHEN round(forecast_mm, 2) >= 50 THEN 'high' WHEN round(forecast_mm, 2) >= 45 THEN 'medium' WHEN forecast_mm IS NOT NULL THEN 'low' END AS forecast_level
FROM forecasts
