-- Outcome label, points of both sides and goal difference of every contest (reads the view contests).
SELECT match_id,
       CASE WHEN home_score > away_score THEN 2 WHEN home_score = away_score THEN 1 ELSE 0 END AS label,
       CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS home_points,
       CASE WHEN away_score > home_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS away_points,
       home_score - away_score AS goal_diff
FROM contests
