SELECT game_pk, at_bat_index, pitch_index, challenger_id, CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position
FROM challenge_log
