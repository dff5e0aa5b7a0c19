-- Clean contests: one row per surviving match_id, typed date and scores, canonical team names, 1990 on.
WITH copies AS (
    SELECT DISTINCT match_id, league_id, date, home_team, away_team, home_score, away_score,
           tournament, city, country, neutral
    FROM match_results
),
typed AS (
    SELECT match_id, league_id,
           CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
                THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS date,
           home_team, away_team,
           TRY_CAST(regexp_replace(home_score, '^\s+|\s+$', '', 'g') AS DOUBLE) AS hs,
           TRY_CAST(regexp_replace(away_score, '^\s+|\s+$', '', 'g') AS DOUBLE) AS aws,
           tournament, city, country, neutral
    FROM copies
),
alias_keys AS (
    SELECT regexp_replace(lower(strip_accents(alias)), '[^\p{L}\p{N}]', '', 'g') AS name_key,
           min(canonical) AS canonical
    FROM team_aliases
    GROUP BY 1
),
kept AS (
    SELECT * FROM typed
    WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND hs IS NOT NULL AND aws IS NOT NULL AND isfinite(hs) AND isfinite(aws)
      AND date >= DATE '1990-01-01'
)
SELECT k.match_id, k.league_id, k.date,
       coalesce(ah.canonical, regexp_replace(k.home_team, '^\s+|\s+$', '', 'g')) AS home_team,
       coalesce(aa.canonical, regexp_replace(k.away_team, '^\s+|\s+$', '', 'g')) AS away_team,
       CAST(trunc(k.hs) AS INTEGER) AS home_score,
       CAST(trunc(k.aws) AS INTEGER) AS away_score,
       k.tournament, k.city, k.country, k.neutral
FROM kept k
LEFT JOIN alias_keys ah ON ah.name_key = regexp_replace(lower(strip_accents(k.home_team)), '[^\p{L}\p{N}]', '', 'g')
LEFT JOIN alias_keys aa ON aa.name_key = regexp_replace(lower(strip_accents(k.away_team)), '[^\p{L}\p{N}]', '', 'g')
