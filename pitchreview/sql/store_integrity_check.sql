SELECT 'orphan_challenge' AS kind, game_pk, count(*) AS n FROM challenge_log
WHERE game_pk NOT IN (SELECT game_pk FROM game_ledger) GROUP BY ALL
UNION ALL
SELECT 'empty_game', game_pk, 0 FROM game_ledger WHERE game_pk NOT IN (SELECT game_pk FROM challenge_log)
UNION ALL
SELECT 'date_mismatch', c.game_pk, count(*) FROM challenge_log c JOIN game_ledger g USING (game_pk)
WHERE c.game_date IS NULL OR g.game_date IS NULL OR c.game_date <> g.game_date GROUP BY ALL
