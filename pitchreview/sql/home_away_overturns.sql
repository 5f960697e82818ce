SELECT CASE WHEN c.challenging_team = g.home_team_id THEN 'home'
            WHEN c.challenging_team = g.away_team_id THEN 'away' ELSE 'other' END AS side,
       c.half_inning, count(*) AS n, count(*) FILTER (WHERE c.is_overturned) AS n_overturned,
       CAST(count(*) FILTER (WHERE c.is_overturned) AS DOUBLE) / count(*) AS rate
FROM challenge_log c JOIN game_ledger g USING (game_pk) GROUP BY ALL
