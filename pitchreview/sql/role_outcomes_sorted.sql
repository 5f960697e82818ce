SELECT CAST(row_number() OVER (ORDER BY challenger_position, is_overturned NULLS LAST) AS INTEGER) AS position,
       challenger_position, is_overturned, n, percent
FROM (SELECT challenger_position, is_overturned, n,
             CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY challenger_position) * 100 AS percent
      FROM (SELECT CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position, is_overturned, count(*) AS n
            FROM challenge_log GROUP BY ALL))
