-- The results of each pair of stop and target by underlying.
-- uses: grid_outcomes
SELECT underlying, stop_points, target_points, count(*) AS signals,
       count(*) FILTER (points > 0) AS targets, count(*) FILTER (points < 0) AS stops,
       coalesce(sum(points), 0) AS total_points, targets / nullif(count(points), 0) AS hit_rate
FROM grid_outcomes
GROUP BY 1, 2, 3
