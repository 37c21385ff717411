WITH s AS (
    SELECT point_name, obs_date, cumulative_settlement,
           sum(coalesce(CAST(settlement_rate AS DECIMAL(28,10)), 0)) OVER (
               PARTITION BY point_name ORDER BY obs_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs
    FROM settlement_history WHERE point_name IS NOT NULL
)
SELECT point_name, obs_date, cumulative_settlement, CAST(rs AS DOUBLE) AS rate_sum,
       CAST(CAST(cumulative_settlement AS DECIMAL(28,10)) - rs AS DOUBLE) AS drift
FROM s
