SELECT 'point_feed' AS dataset, point_name AS raw_name, CASE WHEN regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IS NULL OR regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') END AS point_name, count(*) AS rows
FROM point_feed GROUP BY point_name
UNION ALL
SELECT 'reading_feed' AS dataset, point_name AS raw_name, CASE WHEN regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IS NULL OR regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') END AS point_name, count(*) AS rows
FROM reading_feed GROUP BY point_name
