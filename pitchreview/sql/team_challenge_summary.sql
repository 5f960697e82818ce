SELECT a.challenging_team, t.team_name, a.challenger_position, a.n, a.n_overturned, a.n_unresolved,
       CAST(a.n_overturned AS DOUBLE) / a.n AS rate
FROM (SELECT challenging_team, CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position, count(*) AS n,
             count(*) FILTER (WHERE is_overturned) AS n_overturned,
             count(*) FILTER (WHERE is_overturned IS NULL) AS n_unresolved
      FROM challenge_log GROUP BY ALL) a
LEFT JOIN teams t ON t.team_id = a.challenging_team
