WITH r AS (
    SELECT point_name, obs_date, id,
           CASE WHEN CAST(settlement_rate AS DECIMAL(28,10)) < 0.1 THEN CAST(0.1 AS DECIMAL(28,10))
                ELSE CAST(settlement_rate AS DECIMAL(28,10)) END AS rate
    FROM settlement_history WHERE point_name IS NOT NULL
)
SELECT point_name, obs_date,
       CAST(row_number() OVER w AS INTEGER) AS period,
       CAST(round(rate, 2) AS DOUBLE) AS settlement_rate,
       CAST(round(sum(rate) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_settlement
FROM r
WINDOW w AS (PARTITION BY point_name ORDER BY obs_date, id)
