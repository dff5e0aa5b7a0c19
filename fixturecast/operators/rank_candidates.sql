-- Candidate entrants of the 2026 edition per league by rank, unranked last as 999 (reads the view latest).
WITH flagged AS (
    SELECT *, bool_or(coalesce(version = 2026, false)) OVER (PARTITION BY league_id) AS has_version FROM latest
),
pool AS (
    SELECT league_id, team, min(coalesce(rank, 999.0)) AS sort_rank
    FROM flagged
    WHERE team IS NOT NULL AND (NOT has_version OR version = 2026)
    GROUP BY ALL
)
SELECT league_id, team, sort_rank,
       CAST(row_number() OVER (PARTITION BY league_id ORDER BY sort_rank, team) AS INTEGER) AS cand_no
FROM pool
