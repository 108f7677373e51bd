-- The results of every momentum setting.
-- uses: threshold_grid, threshold_signals AS stored_signals, signal_outcomes
SELECT min_price_pct, min_oi_pct, min_volume, count(signal_id) AS signals,
       count(*) FILTER (result = 'TARGET') AS targets, count(*) FILTER (result = 'STOPLOSS') AS stops,
       coalesce(sum(points), 0) AS total_points, targets / nullif(count(result), 0) AS hit_rate
FROM threshold_grid LEFT JOIN signal_outcomes USING (min_price_pct, min_oi_pct, min_volume)
GROUP BY 1, 2, 3
