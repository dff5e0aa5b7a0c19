-- Knockout win chance of each side of every forecast pair, the draw shared in proportion.
WITH j AS (
    SELECT f.league_id, f.home AS team_a, f.away AS team_b,
           0.5 * (f.p_home + coalesce(m.p_away, 1.0 / 3)) AS a,
           0.5 * (f.p_draw + coalesce(m.p_draw, 1.0 / 3)) AS d,
           0.5 * (f.p_away + coalesce(m.p_home, 1.0 / 3)) AS b
    FROM pair_forecasts f
    LEFT JOIN pair_forecasts m ON m.league_id = f.league_id AND m.home = f.away AND m.away = f.home
),
s AS (
    SELECT league_id, team_a, team_b,
           CASE WHEN a + d + b = 0 THEN 1.0 / 3 ELSE a / (a + d + b) END AS pa,
           CASE WHEN a + d + b = 0 THEN 1.0 / 3 ELSE d / (a + d + b) END AS pd,
           CASE WHEN a + d + b = 0 THEN 1.0 / 3 ELSE b / (a + d + b) END AS pb
    FROM j
),
w AS (SELECT *, CASE WHEN pa + pb = 0 THEN 0.5 ELSE pa + pd * pa / (pa + pb) END AS p FROM s)
SELECT league_id, team_a, team_b, p AS p_a_wins, 1.0 - p AS p_b_wins FROM w
