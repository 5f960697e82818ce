WITH r AS (SELECT *, CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position FROM challenge_log WHERE challenger_id IS NOT NULL),
p AS (SELECT challenger_position, challenger_id, count(*) AS n, count(*) FILTER (WHERE is_overturned) AS n_overturned
      FROM r GROUP BY ALL HAVING count(*) >= 20),
ranked AS (SELECT *, CAST(n_overturned AS DOUBLE) / n AS rate,
                  CAST(row_number() OVER (PARTITION BY challenger_position
                       ORDER BY CAST(n_overturned AS DOUBLE) / n DESC, n DESC, challenger_id) AS INTEGER) AS rank
           FROM p),
names AS (SELECT challenger_position, challenger_id, challenger_name, count(*) AS c FROM r
          WHERE challenger_name IS NOT NULL GROUP BY ALL),
top_name AS (SELECT challenger_position, challenger_id, arg_min(challenger_name, (-c, challenger_name)) AS challenger_name
             FROM names GROUP BY ALL)
SELECT ranked.challenger_position, rank, ranked.challenger_id, top_name.challenger_name, n, n_overturned, rate
FROM ranked LEFT JOIN top_name USING (challenger_position, challenger_id)
WHERE rank <= 10
