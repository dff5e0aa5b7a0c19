-- Mean goals scored and conceded by each side over its last twenty earlier contests (reads the view contests).
WITH sides AS (
    SELECT match_id, 'home' AS side, 0 AS side_ord, league_id, date, home_team AS team, away_team AS opponent,
           home_score AS gf, away_score AS ga
    FROM contests
    UNION ALL
    SELECT match_id, 'away', 1, league_id, date, away_team, home_team, away_score, home_score FROM contests
),
framed AS (
    SELECT *,
           coalesce(avg(gf) OVER w, 1.0) AS raw_attack,
           coalesce(avg(ga) OVER w, 1.0) AS raw_defense
    FROM sides
    WINDOW w AS (PARTITION BY league_id, team ORDER BY date, match_id, side_ord ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT match_id, side, league_id, team,
       CASE WHEN team = opponent AND side = 'away'
            THEN lag(raw_attack) OVER (PARTITION BY league_id, team ORDER BY date, match_id, side_ord)
            ELSE raw_attack END AS attack,
       CASE WHEN team = opponent AND side = 'away'
            THEN lag(raw_defense) OVER (PARTITION BY league_id, team ORDER BY date, match_id, side_ord)
            ELSE raw_defense END AS defense
FROM framed
