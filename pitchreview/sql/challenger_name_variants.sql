SELECT challenger_id, challenger_name, n, CAST(count(*) OVER (PARTITION BY challenger_id) AS INTEGER) AS n_names
FROM (SELECT challenger_id, challenger_name, count(*) AS n FROM challenge_log
      WHERE challenger_id IS NOT NULL AND challenger_name IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY challenger_id) >= 2
