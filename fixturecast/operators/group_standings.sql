-- Played tables per league, tournament and calendar year (reads the view contests).
WITH sides AS (
    SELECT league_id, tournament, year(date) AS year, home_team AS team, home_score AS gf, away_score AS ga FROM contests
    UNION ALL
    SELECT league_id, tournament, year(date), away_team, away_score, home_score FROM contests
),
tab AS (
    SELECT league_id, tournament, year, team, count(*) AS played,
           count(*) FILTER (WHERE gf > ga) AS w, count(*) FILTER (WHERE gf = ga) AS d,
           count(*) FILTER (WHERE gf < ga) AS l, sum(gf)::BIGINT AS gf, sum(ga)::BIGINT AS ga
    FROM sides GROUP BY ALL
)
SELECT league_id, tournament, CAST(year AS INTEGER) AS year, team, played, w, d, l, gf, ga,
       gf - ga AS gd, 3 * w + d AS pts,
       CAST(row_number() OVER (PARTITION BY league_id, tournament, year
                               ORDER BY 3 * w + d DESC, gf - ga DESC, gf DESC, team) AS INTEGER) AS finish
FROM tab
