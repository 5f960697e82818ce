SELECT is_overturned, count(*) AS n FROM challenge_log GROUP BY is_overturned
