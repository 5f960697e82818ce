SELECT pitch_type, CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position, count(*) AS n,
       count(*) FILTER (WHERE is_overturned) AS n_overturned,
       count(*) FILTER (WHERE is_overturned IS NULL) AS n_unresolved,
       CAST(count(*) FILTER (WHERE is_overturned) AS DOUBLE) / count(*) AS rate
FROM challenge_log GROUP BY ALL
