SELECT game_pk, CAST(count(*) AS INTEGER) AS n_landings,
       CAST(count(DISTINCT body) AS INTEGER) AS n_distinct_bodies,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM game_feeds GROUP BY game_pk HAVING count(*) >= 2
