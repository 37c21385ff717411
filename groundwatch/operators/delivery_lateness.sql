WITH r AS (SELECT batch_id, received_at, CASE WHEN regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IS NULL OR regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') END AS k, CASE WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN CAST(try_strptime(substr(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y/%-m/%-d') AS DATE) END AS d FROM reading_feed)
SELECT batch_id, max(received_at) AS received_at,
       count(*) FILTER (WHERE k IS NOT NULL AND d IS NOT NULL) AS rows,
       min(d) FILTER (WHERE k IS NOT NULL) AS min_obs_date,
       max(d) FILTER (WHERE k IS NOT NULL) AS max_obs_date,
       CAST(CAST(max(received_at) AS DATE) - min(d) FILTER (WHERE k IS NOT NULL) AS INTEGER) AS max_lateness_days
FROM r GROUP BY batch_id
