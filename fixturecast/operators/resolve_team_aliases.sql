-- Canonical team of every distinct raw spelling in the results feed.
WITH alias_keys AS (
    SELECT regexp_replace(lower(strip_accents(alias)), '[^\p{L}\p{N}]', '', 'g') AS name_key,
           min(canonical) AS canonical
    FROM team_aliases
    GROUP BY 1
),
spellings AS (
    SELECT home_team AS raw_name FROM match_results WHERE home_team IS NOT NULL
    UNION
    SELECT away_team FROM match_results WHERE away_team IS NOT NULL
)
SELECT s.raw_name, coalesce(a.canonical, regexp_replace(s.raw_name, '^\s+|\s+$', '', 'g')) AS team
FROM spellings s
LEFT JOIN alias_keys a ON a.name_key = regexp_replace(lower(strip_accents(s.raw_name)), '[^\p{L}\p{N}]', '', 'g')
