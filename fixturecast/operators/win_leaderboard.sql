-- Top ten teams per league by title share across runs, with the share of the leader's value.
WITH best AS (SELECT league_id, run_id, team, max(stage) AS stage FROM tournament_runs GROUP BY ALL),
runs AS (SELECT league_id, count(DISTINCT run_id) AS runs FROM tournament_runs GROUP BY ALL),
share AS (
    SELECT b.league_id, b.team, (count(*) FILTER (WHERE b.stage >= 6)) / max(n.runs) AS p_win
    FROM best b JOIN runs n USING (league_id) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY p_win DESC, team) AS place,
           max(p_win) OVER (PARTITION BY league_id) AS lead
    FROM share
)
SELECT league_id, CAST(place AS INTEGER) AS place, team, p_win,
       p_win / CASE WHEN lead = 0 THEN 1.0 ELSE lead END AS vs_leader
FROM ranked WHERE place <= 10
