-- Meetings and wins of every ordered pair that met (reads the view contests).
WITH sides AS (
    SELECT league_id, home_team AS team, away_team AS opponent, home_score > away_score AS won, 1 AS contest FROM contests
    UNION ALL
    SELECT league_id, away_team, home_team, away_score > home_score, CASE WHEN home_team = away_team THEN 0 ELSE 1 END FROM contests
)
SELECT league_id, team, opponent, CAST(sum(contest) AS BIGINT) AS meetings, count(*) FILTER (WHERE won) AS wins,
       (count(*) FILTER (WHERE won)) / sum(contest) AS h2h_winrate
FROM sides GROUP BY ALL
