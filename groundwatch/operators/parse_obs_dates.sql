SELECT batch_id, line_no, obs_date AS raw_date, CASE WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN CAST(try_strptime(substr(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(regexp_replace(obs_date, '^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$', '', 'g'), '%Y/%-m/%-d') AS DATE) END AS obs_date
FROM reading_feed
