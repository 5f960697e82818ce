SELECT game_pk, at_bat_index, pitch_index, game_date,
       CASE WHEN is_overturned IS NULL AND challenger_id IS NULL THEN 'both'
            WHEN is_overturned IS NULL THEN 'outcome' ELSE 'challenger' END AS missing
FROM challenge_log WHERE is_overturned IS NULL OR challenger_id IS NULL
