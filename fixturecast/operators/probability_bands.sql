-- Display band and one-decimal percentage of each forecast's home-win probability.
SELECT league_id, home, away,
       CASE WHEN p_home > 0.6 THEN 'high' WHEN p_home >= 0.4 THEN 'middle' ELSE 'low' END AS band,
       printf('%.1f%%', round(p_home * 100.0, 1)) AS percent
FROM pair_forecasts
