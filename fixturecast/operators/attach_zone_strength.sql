-- Zone and zone strength of every team that played (reads the view contests).
WITH teams AS (
    SELECT league_id, home_team AS team FROM contests UNION SELECT league_id, away_team FROM contests
)
SELECT t.league_id, t.team, z.zone, coalesce(s.strength, 0.62) AS strength
FROM teams t
LEFT JOIN zone_members z ON z.team = t.team
LEFT JOIN zone_strengths s ON s.zone = z.zone
