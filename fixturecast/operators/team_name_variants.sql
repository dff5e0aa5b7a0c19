-- Uses of every raw spelling per league, with the canonical team it resolves to.
WITH alias_keys AS (
    SELECT regexp_replace(lower(strip_accents(alias)), '[^\p{L}\p{N}]', '', 'g') AS name_key,
           min(canonical) AS canonical
    FROM team_aliases
    GROUP BY 1
),
cells AS (
    SELECT league_id, home_team AS raw_name FROM match_results WHERE home_team IS NOT NULL
    UNION ALL
    SELECT league_id, away_team FROM match_results WHERE away_team IS NOT NULL
),
uses AS (SELECT league_id, raw_name, count(*) AS uses FROM cells GROUP BY ALL)
SELECT u.league_id, coalesce(a.canonical, regexp_replace(u.raw_name, '^\s+|\s+$', '', 'g')) AS team, u.raw_name, u.uses
FROM uses u
LEFT JOIN alias_keys a ON a.name_key = regexp_replace(lower(strip_accents(u.raw_name)), '[^\p{L}\p{N}]', '', 'g')
