SELECT CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position, is_overturned, count(*) AS n
FROM challenge_log GROUP BY ALL
