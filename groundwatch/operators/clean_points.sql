WITH clean_points AS (
    SELECT point_name, chainage, CASE WHEN regexp_full_match(regexp_replace(x_coord, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(x_coord, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END AS x_coord, CASE WHEN regexp_full_match(regexp_replace(y_coord, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(y_coord, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END AS y_coord,
           CASE WHEN regexp_full_match(regexp_replace(h_initial, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(h_initial, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END AS h_initial, point_type
    FROM (SELECT * REPLACE (CASE WHEN regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IS NULL OR regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') END AS point_name) FROM point_feed)
    WHERE point_name IS NOT NULL
      AND NOT (x_coord IS NULL OR x_coord IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
      AND NOT (y_coord IS NULL OR y_coord IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
    QUALIFY row_number() OVER (PARTITION BY point_name ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1
)
SELECT * FROM clean_points
