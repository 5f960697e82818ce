WITH r AS (SELECT CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position, is_overturned, pitch_index, inning, at_bat_index FROM challenge_log)
SELECT 'outcome' AS section, CAST(NULL AS VARCHAR) AS challenger_position, is_overturned,
       CAST(NULL AS INTEGER) AS bin, n, CAST(n AS DOUBLE) / sum(n) OVER () * 100 AS percent
FROM (SELECT is_overturned, count(*) AS n FROM r GROUP BY ALL)
UNION ALL
SELECT 'role_outcome', challenger_position, is_overturned, NULL, n,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY challenger_position) * 100
FROM (SELECT challenger_position, is_overturned, count(*) AS n FROM r GROUP BY ALL)
UNION ALL
SELECT 'pitch_index', challenger_position, NULL, pitch_index, count(*), NULL FROM r WHERE pitch_index IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'inning', challenger_position, NULL, inning, count(*), NULL FROM r WHERE inning IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'at_bat_index', challenger_position, NULL, at_bat_index, count(*), NULL FROM r WHERE at_bat_index IS NOT NULL GROUP BY ALL
