WITH r AS (
    SELECT batch_id, received_at, CASE WHEN regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IS NULL OR regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') END AS k, CASE WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN CAST(try_strptime(substr(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y/%-m/%-d') AS DATE) END AS d,
           (CASE WHEN NOT (period IS NULL OR period IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND TRY_CAST(round_even(CASE WHEN regexp_full_match(regexp_replace(period, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(period, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END, 0) AS INTEGER) IS NULL THEN 1 ELSE 0 END
            + CASE WHEN NOT (settlement_rate IS NULL OR settlement_rate IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND CASE WHEN regexp_full_match(regexp_replace(settlement_rate, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(settlement_rate, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END
            + CASE WHEN NOT (cumulative_settlement IS NULL OR cumulative_settlement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND CASE WHEN regexp_full_match(regexp_replace(cumulative_settlement, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cumulative_settlement, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END) AS bad
    FROM reading_feed
), dup AS (
    SELECT batch_id, sum(n - 1) AS duplicate_rows
    FROM (SELECT batch_id, k, d, count(*) AS n FROM r WHERE k IS NOT NULL AND d IS NOT NULL GROUP BY ALL)
    GROUP BY batch_id
)
SELECT r.batch_id, max(received_at) AS received_at, count(*) AS total_rows,
       count(*) FILTER (WHERE k IS NULL) AS blank_key_rows,
       count(*) FILTER (WHERE d IS NULL) AS bad_date_rows,
       sum(bad) AS bad_number_cells,
       coalesce(max(dup.duplicate_rows), 0) AS duplicate_rows
FROM r LEFT JOIN dup USING (batch_id)
GROUP BY r.batch_id
