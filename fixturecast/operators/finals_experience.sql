-- Distinct earlier world-finals years of each side before every contest (reads the view contests).
WITH sides AS (
    SELECT match_id, 'home' AS side, 0 AS side_ord, league_id, date, home_team AS team, away_team AS opponent,
           tournament
    FROM contests
    UNION ALL
    SELECT match_id, 'away', 1, league_id, date, away_team, home_team, tournament FROM contests
),
framed AS (
    SELECT *,
           coalesce(len(list_distinct(list(CASE WHEN tournament = 'World Finals' THEN year(date) END) OVER (
               PARTITION BY league_id, team ORDER BY date, match_id, side_ord
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))), 0) AS raw_exp
    FROM sides
)
SELECT match_id, side, league_id, team,
       CAST(CASE WHEN team = opponent AND side = 'away'
                 THEN lag(raw_exp) OVER (PARTITION BY league_id, team ORDER BY date, match_id, side_ord)
                 ELSE raw_exp END AS INTEGER) AS wc_experience
FROM framed
