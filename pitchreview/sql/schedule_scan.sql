WITH pages AS (
    SELECT page_id, landed_at,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON)
                ELSE error('unreadable schedule page') END AS doc
    FROM schedule_pages WHERE sport_id = 1 AND game_type = 'R'
), days AS (
    SELECT page_id, doc, unnest(range(CAST(coalesce(json_array_length(doc, '$.dates'), 0) AS BIGINT))) AS date_pos
    FROM pages
), per_page AS (
    SELECT page_id, sum(coalesce(json_array_length(doc, '$.dates[' || date_pos || '].games'), 0)) AS n_games
    FROM days GROUP BY page_id
)
SELECT p.page_id, p.landed_at,
       CAST(coalesce(json_array_length(p.doc, '$.dates'), 0) AS INTEGER) AS n_dates,
       CAST(coalesce(g.n_games, 0) AS INTEGER) AS n_games
FROM pages p LEFT JOIN per_page g USING (page_id)
