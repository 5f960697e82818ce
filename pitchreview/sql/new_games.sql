WITH pages AS (
    SELECT page_id, landed_at,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON)
                ELSE error('unreadable schedule page') END AS doc
    FROM schedule_pages WHERE sport_id = 1 AND game_type = 'R'
), days AS (
    SELECT page_id, landed_at, doc, unnest(range(CAST(coalesce(json_array_length(doc, '$.dates'), 0) AS BIGINT))) AS date_pos
    FROM pages
), day_docs AS (
    SELECT page_id, landed_at, date_pos, json_extract(doc, '$.dates[' || date_pos || ']') AS day FROM days
), games AS (
    SELECT page_id, landed_at, date_pos, day,
           unnest(range(CAST(coalesce(json_array_length(day, '$.games'), 0) AS BIGINT))) AS game_pos
    FROM day_docs
), listed AS (
    SELECT page_id, landed_at, date_pos, game_pos, json_extract_string(day, '$.date') AS day_text,
           json_extract(day, '$.games[' || game_pos || ']') AS g
    FROM games
), flat AS (
    SELECT page_id, landed_at, date_pos, game_pos,
           CAST(json_extract_string(g, '$.gamePk') AS BIGINT) AS game_pk,
           CAST(day_text AS DATE) AS game_date,
           CAST(json_extract_string(g, '$.teams.home.team.id') AS BIGINT) AS home_team_id,
           CAST(json_extract_string(g, '$.teams.away.team.id') AS BIGINT) AS away_team_id,
           json_extract_string(g, '$.teams.home.team.name') AS home_team,
           json_extract_string(g, '$.teams.away.team.name') AS away_team
    FROM listed
)
SELECT CAST(page_id AS BIGINT) AS page_id, CAST(date_pos AS INTEGER) AS date_pos,
       CAST(game_pos AS INTEGER) AS game_pos, game_pk, game_date
FROM flat
WHERE game_date BETWEEN DATE '2026-03-26' AND DATE '2026-09-27'
  AND game_pk NOT IN (SELECT game_pk FROM game_ledger WHERE game_pk IS NOT NULL)
