-- Per league: forecast rows, bad sums, zero rows, out-of-range values and missing mirrors.
WITH j AS (
    SELECT f.*, abs(f.p_home + f.p_draw + f.p_away - 1.0) > 1e-6 AS bad_sum,
           f.p_home = 0 AND f.p_draw = 0 AND f.p_away = 0 AS zero,
           f.p_home < 0 OR f.p_home > 1 OR f.p_draw < 0 OR f.p_draw > 1 OR f.p_away < 0 OR f.p_away > 1 AS oor,
           NOT EXISTS (SELECT 1 FROM pair_forecasts m
                       WHERE m.league_id = f.league_id AND m.home = f.away AND m.away = f.home) AS no_mirror
    FROM pair_forecasts f
)
SELECT league_id, count(*) AS pairs,
       count(*) FILTER (WHERE bad_sum) AS bad_sum,
       count(*) FILTER (WHERE zero) AS zero_rows,
       count(*) FILTER (WHERE oor) AS out_of_range,
       count(*) FILTER (WHERE no_mirror) AS missing_mirror,
       count(*) FILTER (WHERE bad_sum AND NOT zero) = 0 AND count(*) FILTER (WHERE oor) = 0
           AND count(*) FILTER (WHERE no_mirror) = 0 AS ok
FROM j
GROUP BY league_id
