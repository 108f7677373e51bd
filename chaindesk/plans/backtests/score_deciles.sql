-- The results of each tenth of the signals by score.
-- uses: signal_outcomes
SELECT decile, min(score) AS min_score, max(score) AS max_score, count(*) AS signals,
       count(*) FILTER (result = 'TARGET') AS targets, count(*) FILTER (result = 'STOPLOSS') AS stops,
       coalesce(sum(points), 0) AS total_points, targets / nullif(count(result), 0) AS hit_rate
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY score, signal_id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM signal_outcomes
    WHERE score IS NOT NULL
)
GROUP BY decile
