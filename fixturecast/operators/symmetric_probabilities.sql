-- Each forecast averaged with its mirror (a missing row counts a third each) and renormalised.
WITH j AS (
    SELECT f.league_id, f.home AS team_a, f.away AS team_b,
           0.5 * (f.p_home + coalesce(m.p_away, 1.0 / 3)) AS a,
           0.5 * (f.p_draw + coalesce(m.p_draw, 1.0 / 3)) AS d,
           0.5 * (f.p_away + coalesce(m.p_home, 1.0 / 3)) AS b
    FROM pair_forecasts f
    LEFT JOIN pair_forecasts m ON m.league_id = f.league_id AND m.home = f.away AND m.away = f.home
)
SELECT league_id, team_a, team_b,
       CASE WHEN a + d + b = 0 THEN 1.0 / 3 ELSE a / (a + d + b) END AS p_a,
       CASE WHEN a + d + b = 0 THEN 1.0 / 3 ELSE d / (a + d + b) END AS p_draw,
       CASE WHEN a + d + b = 0 THEN 1.0 / 3 ELSE b / (a + d + b) END AS p_b
FROM j
