-- Log squad value of every team that played, the league median standing in for missing or non-positive values
-- (reads the views contests and latest).
WITH teams AS (
    SELECT league_id, home_team AS team FROM contests UNION SELECT league_id, away_team FROM contests
),
fallback AS (
    SELECT league_id, median(squad_total_market_value_eur) AS fallback
    FROM latest
    WHERE squad_total_market_value_eur IS NOT NULL AND squad_total_market_value_eur <> 0
    GROUP BY league_id
)
SELECT t.league_id, t.team,
       ln(1 + CASE WHEN l.squad_total_market_value_eur IS NULL OR l.squad_total_market_value_eur <= 0
                   THEN coalesce(f.fallback, 1.0) ELSE l.squad_total_market_value_eur END) AS value_log
FROM teams t
LEFT JOIN latest l ON l.league_id = t.league_id AND l.team = t.team
LEFT JOIN fallback f ON f.league_id = t.league_id
