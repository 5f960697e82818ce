SELECT game_pk, challenging_team, at_bat_index, pitch_index,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       CAST(count(*) OVER w AS INTEGER) AS used_so_far,
       CAST(count(*) FILTER (WHERE is_overturned) OVER w AS INTEGER) AS overturned_so_far,
       CAST(count(*) FILTER (WHERE NOT is_overturned) OVER w AS INTEGER) AS lost_so_far
FROM challenge_log WHERE challenging_team IS NOT NULL
WINDOW w AS (PARTITION BY game_pk, challenging_team ORDER BY at_bat_index, pitch_index
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
