-- For each date, the pair that did best on all earlier dates.
-- uses: grid_outcomes
WITH daily AS (
    SELECT trade_date, stop_points, target_points, count(*) AS signals, coalesce(sum(points), 0) AS day_points
    FROM grid_outcomes
    GROUP BY ALL
), with_past AS (
    SELECT d.*, sum(e.day_points) AS past_points
    FROM daily d JOIN daily e USING (stop_points, target_points)
    WHERE e.trade_date < d.trade_date
    GROUP BY ALL
)
SELECT trade_date, w.stop_points, w.target_points, past_points, w.signals, w.day_points, d.day_points AS default_points
FROM with_past w JOIN (FROM daily WHERE stop_points = 5 AND target_points = 5) d USING (trade_date)
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY past_points DESC, w.stop_points, w.target_points) = 1
