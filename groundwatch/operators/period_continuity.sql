WITH n AS (
    SELECT point_name, obs_date, period,
           CAST(row_number() OVER (PARTITION BY point_name ORDER BY obs_date, id) AS INTEGER) AS expected_period
    FROM settlement_history WHERE point_name IS NOT NULL
)
SELECT * FROM n WHERE period IS NULL OR period <> expected_period
