-- The results by underlying, side, hour and band, with all subtotals.
-- uses: signal_outcomes, screen_signals
SELECT grouping(u, s, h, b)::INT AS rolled_up, coalesce(u, '*') AS underlying, coalesce(s, '*') AS side,
       coalesce(h, '*') AS hour_of_day, coalesce(b, '*') AS band, count(*) AS signals,
       count(*) FILTER (result = 'TARGET') AS targets, count(*) FILTER (result = 'STOPLOSS') AS stops,
       coalesce(sum(points), 0) AS total_points, targets / nullif(count(result), 0) AS hit_rate
FROM (
    SELECT underlying AS u, side AS s, strftime(created_at, '%H') AS h, if(in_band, 'IN', 'OUT') AS b, result, points
    FROM signal_outcomes JOIN screen_signals USING (signal_id)
)
GROUP BY CUBE (u, s, h, b)
HAVING count(*) > 0
