SELECT p.point_name, CAST(g.period AS INTEGER) AS period,
       CAST(DATE '2024-01-01' + CAST(30 * (g.period - 1) AS INTEGER) AS DATE) AS obs_date
FROM monitor_points p CROSS JOIN range(1, 13) g(period)
