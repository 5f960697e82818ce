SELECT u.challenging_team, u.inning, u.half_inning, t.team_name, u.n, u.n_overturned,
       CAST(u.n AS DOUBLE) / sum(u.n) OVER (PARTITION BY u.challenging_team) AS share
FROM (SELECT challenging_team, inning, half_inning, count(*) AS n,
             count(*) FILTER (WHERE is_overturned) AS n_overturned
      FROM challenge_log GROUP BY ALL) u
LEFT JOIN teams t ON t.team_id = u.challenging_team
