WITH prepared AS (
    SELECT batch_id, line_no, received_at, CASE WHEN regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IS NULL OR regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE regexp_replace(point_name, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') END AS point_name, CASE WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN CAST(try_strptime(substr(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y/%-m/%-d') AS DATE) END AS obs_date,
           TRY_CAST(round_even(CASE WHEN regexp_full_match(regexp_replace(period, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(period, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END, 0) AS INTEGER) AS period, CASE WHEN regexp_full_match(regexp_replace(settlement_rate, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(settlement_rate, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END AS settlement_rate,
           CASE WHEN regexp_full_match(regexp_replace(cumulative_settlement, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cumulative_settlement, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g') AS DOUBLE) END AS cumulative_settlement, remark, instrument
    FROM reading_feed
), clean_obs AS (
    SELECT * FROM prepared
    WHERE point_name IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_name, obs_date ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1
)
SELECT point_name, obs_date, period, settlement_rate, cumulative_settlement, remark FROM clean_obs
