-- Weighted form of each side before every contest: last ten earlier points weighted 1..k, over 3 (reads the view contests).
WITH sides AS (
    SELECT match_id, 'home' AS side, 0 AS side_ord, league_id, date, home_team AS team, away_team AS opponent,
           CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS points
    FROM contests
    UNION ALL
    SELECT match_id, 'away', 1, league_id, date, away_team, home_team,
           CASE WHEN away_score > home_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END
    FROM contests
),
framed AS (
    SELECT *, list(points) OVER (PARTITION BY league_id, team ORDER BY date, match_id, side_ord
                                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS last_points
    FROM sides
),
valued AS (
    SELECT *, CASE WHEN last_points IS NULL OR len(last_points) = 0 THEN 0.5
                   ELSE list_sum(list_transform(last_points, lambda p, i: p * i))::DOUBLE
                        / (len(last_points) * (len(last_points) + 1) / 2) / 3 END AS raw_form
    FROM framed
)
SELECT match_id, side, league_id, team,
       CASE WHEN team = opponent AND side = 'away'
            THEN lag(raw_form) OVER (PARTITION BY league_id, team ORDER BY date, match_id, side_ord)
            ELSE raw_form END AS form
FROM valued
