SELECT is_overturned, n, CAST(n AS DOUBLE) / sum(n) OVER () * 100 AS percent
FROM (SELECT is_overturned, count(*) AS n FROM challenge_log GROUP BY is_overturned)
