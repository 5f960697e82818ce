SELECT game_pk, at_bat_index, pitch_index, game_date, inning, half_inning, batter_id, batter_name,
       pitcher_id, pitcher_name, challenging_team, challenger_id, challenger_name, original_call,
       is_overturned, px, pz, sz_top, sz_bot, zone, pitch_type
FROM challenge_log
