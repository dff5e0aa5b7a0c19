-- Mean log loss per league of the forecasts of played contests (reads the view contests).
SELECT c.league_id, count(*) AS scored,
       avg(-ln(greatest(CASE WHEN c.home_score > c.away_score THEN f.p_home
                             WHEN c.home_score = c.away_score THEN f.p_draw
                             ELSE f.p_away END, 1e-15))) AS log_loss
FROM contests c
JOIN pair_forecasts f ON f.league_id = c.league_id AND f.home = c.home_team AND f.away = c.away_team
GROUP BY c.league_id
