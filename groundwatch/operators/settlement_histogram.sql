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
), b AS (
    SELECT CASE WHEN min(c) = max(c) THEN min(c) - 50 ELSE min(c) END AS lo,
           CASE WHEN min(c) = max(c) THEN max(c) + 50 ELSE max(c) END AS hi
    FROM v HAVING count(*) > 0
), bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i)),
counts AS (
    SELECT CAST(least((v.c - b.lo) * 10 // (b.hi - b.lo), 9) AS INTEGER) AS bin, count(*) AS points
    FROM v, b GROUP BY 1
)
SELECT bins.bin,
       b.lo / 100.0 + bins.bin * (b.hi / 100.0 - b.lo / 100.0) / 10.0 AS lower,
       b.lo / 100.0 + (bins.bin + 1) * (b.hi / 100.0 - b.lo / 100.0) / 10.0 AS upper,
       coalesce(counts.points, 0) AS points
FROM bins CROSS JOIN b LEFT JOIN counts USING (bin)
ORDER BY bins.bin
