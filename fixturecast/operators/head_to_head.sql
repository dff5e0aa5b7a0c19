-- Earlier meetings of each side with this opponent (either venue) and the share it won (reads the view contests).
WITH sides AS (
    SELECT match_id, 'home' AS side, 0 AS side_ord, league_id, date, home_team AS team, away_team AS opponent,
           home_score > away_score AS won
    FROM contests
    UNION ALL
    SELECT match_id, 'away', 1, league_id, date, away_team, home_team, away_score > home_score FROM contests
),
framed AS (
    SELECT *,
           coalesce(sum(CASE WHEN team = opponent AND side = 'away' THEN 0 ELSE 1 END) OVER w, 0) AS m,
           coalesce(sum(CASE WHEN won THEN 1 ELSE 0 END) OVER w, 0) AS wins
    FROM sides
    WINDOW w AS (PARTITION BY league_id, team, opponent ORDER BY date, match_id, side_ord
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
valued AS (
    SELECT *, CASE WHEN m = 0 THEN 0.5 ELSE wins / m END AS raw_rate FROM framed
)
SELECT match_id, side, league_id, team, opponent,
       CAST(CASE WHEN team = opponent AND side = 'away'
                 THEN lag(m) OVER (PARTITION BY league_id, team, opponent ORDER BY date, match_id, side_ord)
                 ELSE m END AS BIGINT) AS meetings,
       CASE WHEN team = opponent AND side = 'away'
            THEN lag(raw_rate) OVER (PARTITION BY league_id, team, opponent ORDER BY date, match_id, side_ord)
            ELSE raw_rate END AS h2h_winrate
FROM valued
