-- Profile rank of every team that played, else the default 50 (reads the views contests and latest).
WITH teams AS (
    SELECT league_id, home_team AS team FROM contests UNION SELECT league_id, away_team FROM contests
)
SELECT t.league_id, t.team, coalesce(l.rank, 50.0) AS rank, l.rank IS NOT NULL AS has_rank
FROM teams t
LEFT JOIN latest l ON l.league_id = t.league_id AND l.team = t.team
