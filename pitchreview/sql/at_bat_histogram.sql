SELECT at_bat_index, CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position, count(*) AS n
FROM challenge_log WHERE at_bat_index IS NOT NULL GROUP BY ALL
