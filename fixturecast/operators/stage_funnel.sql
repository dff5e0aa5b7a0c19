-- Share of a league's runs in which each roster team reached at least each stage.
WITH best AS (SELECT league_id, run_id, team, max(stage) AS stage FROM tournament_runs GROUP BY ALL),
runs AS (SELECT league_id, count(DISTINCT run_id) AS runs FROM tournament_runs GROUP BY ALL),
reached AS (
    SELECT league_id, team,
           count(*) FILTER (WHERE stage >= 1) AS q, count(*) FILTER (WHERE stage >= 2) AS r16,
           count(*) FILTER (WHERE stage >= 3) AS qf, count(*) FILTER (WHERE stage >= 4) AS sf,
           count(*) FILTER (WHERE stage >= 5) AS fin, count(*) FILTER (WHERE stage >= 6) AS win
    FROM best GROUP BY ALL
)
SELECT r.league_id, r.team, n.runs,
       r.q / n.runs AS p_qualify, r.q / n.runs AS p_r32, r.r16 / n.runs AS p_r16, r.qf / n.runs AS p_qf,
       r.sf / n.runs AS p_sf, r.fin / n.runs AS p_final, r.win / n.runs AS p_win
FROM reached r JOIN runs n USING (league_id)
