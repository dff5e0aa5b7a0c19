-- Importance and tier of every distinct tournament text, null included; first matching rule wins.
WITH names AS (SELECT DISTINCT tournament, lower(tournament) AS t FROM match_results)
SELECT tournament,
       CAST(CASE WHEN contains(t, 'friendly') THEN 0.2
                 WHEN contains(t, 'qualifi') OR contains(t, 'nations league') THEN 0.85
                 WHEN contains(t, 'world finals') OR contains(t, 'continental championship') OR contains(t, 'gold cup')
                      OR contains(t, 'confederations cup') OR contains(t, 'nations cup') THEN 1.0
                 ELSE 0.65 END AS DOUBLE) AS importance,
       CASE WHEN contains(t, 'friendly') THEN 'friendly'
            WHEN contains(t, 'qualifi') OR contains(t, 'nations league') THEN 'qualifier'
            WHEN contains(t, 'world finals') OR contains(t, 'continental championship') OR contains(t, 'gold cup')
                 OR contains(t, 'confederations cup') OR contains(t, 'nations cup') THEN 'major'
            ELSE 'other' END AS tier
FROM names
