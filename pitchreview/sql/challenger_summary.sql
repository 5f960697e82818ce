WITH r AS (SELECT *, CASE WHEN challenger_id = batter_id THEN 'batter' WHEN challenger_id = pitcher_id THEN 'pitcher' ELSE 'catcher' END AS challenger_position FROM challenge_log WHERE challenger_id IS NOT NULL),
names AS (SELECT challenger_id, challenger_name, count(*) AS c FROM r WHERE challenger_name IS NOT NULL GROUP BY ALL),
top_name AS (SELECT challenger_id, arg_min(challenger_name, (-c, challenger_name)) AS challenger_name FROM names GROUP BY ALL),
roles AS (SELECT challenger_id, challenger_position, count(*) AS c FROM r GROUP BY ALL),
top_role AS (SELECT challenger_id, arg_min(challenger_position, (-c, challenger_position)) AS role FROM roles GROUP BY ALL),
tot AS (SELECT challenger_id, count(*) AS n, count(*) FILTER (WHERE is_overturned) AS n_overturned,
               count(*) FILTER (WHERE is_overturned IS NULL) AS n_unresolved FROM r GROUP BY ALL)
SELECT tot.challenger_id, top_name.challenger_name, top_role.role, n, n_overturned, n_unresolved,
       CAST(n_overturned AS DOUBLE) / n AS rate
FROM tot LEFT JOIN top_name USING (challenger_id) LEFT JOIN top_role USING (challenger_id)
