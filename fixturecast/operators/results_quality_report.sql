-- Raw result rows per league by cleaning outcome: repeat, the first drop reason, or kept.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at) AS n,
           CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
                THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS d,
           TRY_CAST(regexp_replace(home_score, '^\s+|\s+$', '', 'g') AS DOUBLE) AS hs,
           TRY_CAST(regexp_replace(away_score, '^\s+|\s+$', '', 'g') AS DOUBLE) AS aws
    FROM match_results
)
SELECT league_id,
       CASE WHEN n > 1 THEN 'repeat'
            WHEN d IS NULL THEN 'bad_date'
            WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
            WHEN hs IS NULL OR aws IS NULL OR NOT isfinite(hs) OR NOT isfinite(aws) THEN 'bad_score'
            WHEN d < DATE '1990-01-01' THEN 'before_1990'
            ELSE 'kept' END AS outcome,
       count(*) AS rows
FROM numbered
GROUP BY ALL
