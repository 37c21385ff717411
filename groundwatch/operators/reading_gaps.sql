WITH d AS (
    SELECT point_name, lag(obs_date) OVER (PARTITION BY point_name ORDER BY obs_date, id) AS gap_start, obs_date AS gap_end
    FROM settlement_history WHERE point_name IS NOT NULL AND obs_date IS NOT NULL
)
SELECT point_name, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM d WHERE gap_start IS NOT NULL AND gap_end - gap_start > 45
