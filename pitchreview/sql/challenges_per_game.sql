SELECT g.game_pk, g.game_date, count(c.game_pk) AS n_challenges
FROM game_ledger g LEFT JOIN challenge_log c USING (game_pk) GROUP BY ALL
