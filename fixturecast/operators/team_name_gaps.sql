-- Where each team of a league is known, and the spelling its records should join (reads the views contests, latest and draw).
WITH played AS (
    SELECT league_id, home_team AS team, match_id FROM contests
    UNION
    SELECT league_id, away_team, match_id FROM contests
),
forecast AS (SELECT league_id, home AS team FROM pair_forecasts UNION SELECT league_id, away FROM pair_forecasts),
drawn AS (SELECT league_id, team FROM draw WHERE NOT is_placeholder),
teams AS (
    SELECT league_id, team FROM played
    UNION SELECT league_id, team FROM latest
    UNION SELECT league_id, team FROM drawn
    UNION SELECT league_id, team FROM forecast
),
known AS (
    SELECT t.league_id, t.team,
           regexp_replace(lower(strip_accents(t.team)), '[^\p{L}\p{N}]', '', 'g') AS name_key,
           (SELECT count(*) FROM played p WHERE p.league_id = t.league_id AND p.team = t.team) AS contests
    FROM teams t
    WHERE t.team IS NOT NULL
)
SELECT league_id, team, contests,
       (league_id, team) IN (SELECT (league_id, team) FROM latest WHERE team IS NOT NULL) AS in_profiles,
       (league_id, team) IN (SELECT (league_id, team) FROM drawn WHERE team IS NOT NULL) AS in_draw,
       (league_id, team) IN (SELECT (league_id, team) FROM forecast WHERE team IS NOT NULL) AS in_forecasts,
       team IN (SELECT team FROM zone_members WHERE team IS NOT NULL) AS has_zone,
       CASE WHEN name_key <> '' THEN nullif(
           first_value(team) OVER (PARTITION BY league_id, name_key ORDER BY contests DESC, team), team) END AS same_as
FROM known
