-- The latest profile row per league and team, with one coalesced rank.
WITH alias_keys AS (
    SELECT regexp_replace(lower(strip_accents(alias)), '[^\p{L}\p{N}]', '', 'g') AS name_key,
           min(canonical) AS canonical
    FROM team_aliases
    GROUP BY 1
),
resolved AS (
    SELECT p.league_id,
           coalesce(a.canonical, regexp_replace(p.team, '^\s+|\s+$', '', 'g')) AS team,
           p.version, CAST(coalesce(p.rank, p.pre_tournament_rank) AS DOUBLE) AS rank,
           p.squad_total_market_value_eur, p.source
    FROM team_profiles p
    LEFT JOIN alias_keys a ON a.name_key = regexp_replace(lower(strip_accents(p.team)), '[^\p{L}\p{N}]', '', 'g')
    WHERE p.team IS NOT NULL
)
SELECT league_id, team, version, rank, squad_total_market_value_eur, source
FROM resolved
QUALIFY row_number() OVER (PARTITION BY league_id, team
                           ORDER BY version DESC NULLS LAST, CASE WHEN source = 'test' THEN 0 ELSE 1 END,
                                    rank ASC NULLS LAST, squad_total_market_value_eur ASC NULLS LAST) = 1
