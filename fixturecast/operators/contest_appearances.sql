-- Two team-side rows per contest (reads the view contests).
SELECT match_id, 'home' AS side, league_id, date, home_team AS team, away_team AS opponent,
       home_score AS goals_for, away_score AS goals_against,
       CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS points,
       home_score > away_score AS won, tournament
FROM contests
UNION ALL
SELECT match_id, 'away', league_id, date, away_team, home_team, away_score, home_score,
       CASE WHEN away_score > home_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END,
       away_score > home_score, tournament
FROM contests
