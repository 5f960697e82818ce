WITH d AS (SELECT game_date, CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position, count(*) AS n,
                  count(*) FILTER (WHERE is_overturned) AS n_overturned
           FROM challenge_log WHERE game_date IS NOT NULL GROUP BY ALL)
SELECT a.game_date, a.challenger_position, a.n, a.n_overturned, CAST(a.n_overturned AS DOUBLE) / a.n AS rate,
       CAST(sum(b.n) AS BIGINT) AS n_7d, CAST(sum(b.n_overturned) AS BIGINT) AS n_overturned_7d,
       CAST(sum(b.n_overturned) AS DOUBLE) / sum(b.n) AS rate_7d
FROM d a JOIN d b ON a.challenger_position = b.challenger_position
 AND b.game_date BETWEEN a.game_date - INTERVAL 6 DAY AND a.game_date
GROUP BY a.game_date, a.challenger_position, a.n, a.n_overturned
