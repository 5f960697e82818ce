SELECT round_even(CAST(n AS DOUBLE) / total * 100, 2) AS rate
FROM (SELECT count(*) FILTER (WHERE is_overturned) AS n, count(*) AS total FROM challenge_log)
WHERE n > 0
