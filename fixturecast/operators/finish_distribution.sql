-- Group finishes 1 to 4 per team across runs, with the modal finish (ties to the better) and its share.
WITH c AS (
    SELECT league_id, team,
           count(*) FILTER (WHERE finish = 1) AS n1, count(*) FILTER (WHERE finish = 2) AS n2,
           count(*) FILTER (WHERE finish = 3) AS n3, count(*) FILTER (WHERE finish = 4) AS n4
    FROM tournament_runs GROUP BY ALL
),
m AS (
    SELECT *, greatest(n1, n2, n3, n4) AS top, n1 + n2 + n3 + n4 AS total FROM c
)
SELECT league_id, team, n1, n2, n3, n4,
       CASE WHEN total = 0 THEN NULL
            WHEN n1 = top THEN 1 WHEN n2 = top THEN 2 WHEN n3 = top THEN 3 ELSE 4 END::INTEGER AS modal_finish,
       CASE WHEN total = 0 THEN NULL ELSE top / total END::DOUBLE AS modal_share
FROM m
