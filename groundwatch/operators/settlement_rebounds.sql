WITH v AS (
    SELECT point_name, obs_date, cumulative_settlement,
           lag(obs_date) OVER w AS previous_date, lag(cumulative_settlement) OVER w AS previous_cumulative
    FROM settlement_history
    WHERE point_name IS NOT NULL AND cumulative_settlement IS NOT NULL AND NOT isnan(cumulative_settlement)
    WINDOW w AS (PARTITION BY point_name ORDER BY obs_date, id)
)
SELECT point_name, obs_date, previous_date, previous_cumulative, cumulative_settlement,
       CAST(CAST(previous_cumulative AS DECIMAL(28,10)) - CAST(cumulative_settlement AS DECIMAL(28,10)) AS DOUBLE) AS drop_mm
FROM v WHERE cumulative_settlement < previous_cumulative
