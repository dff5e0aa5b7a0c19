-- Draw slots with canonical teams, trimmed upper-case group labels and a boolean placeholder flag.
WITH alias_keys AS (
    SELECT regexp_replace(lower(strip_accents(alias)), '[^\p{L}\p{N}]', '', 'g') AS name_key,
           min(canonical) AS canonical
    FROM team_aliases
    GROUP BY 1
)
SELECT d.league_id, d.slot_no,
       CASE WHEN d.team IS NULL THEN NULL
            ELSE coalesce(a.canonical, regexp_replace(d.team, '^\s+|\s+$', '', 'g')) END AS team,
       upper(regexp_replace(d.group_letter, '^\s+|\s+$', '', 'g')) AS grp,
       coalesce(d.is_placeholder, false) AS is_placeholder
FROM draw_slots d
LEFT JOIN alias_keys a ON a.name_key = regexp_replace(lower(strip_accents(d.team)), '[^\p{L}\p{N}]', '', 'g')
