-- The results of shared and exclusive signals by underlying.
-- uses: strategy_signals AS stored_signals, signal_outcomes
SELECT underlying, source, count(*) AS signals,
       count(*) FILTER (result = 'TARGET') AS targets, count(*) FILTER (result = 'STOPLOSS') AS stops,
       coalesce(sum(points), 0) AS total_points, targets / nullif(count(result), 0) AS hit_rate
FROM signal_outcomes
GROUP BY 1, 2
