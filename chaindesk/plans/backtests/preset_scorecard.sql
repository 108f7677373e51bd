-- The results of the three presets by underlying and label.
-- uses: testable_signals, forward_quotes
WITH presets(preset, stop, target) AS (
    VALUES ('label', 5, 5), ('wide', 1, 50), ('tight', 2, 2)
), exits AS (
    SELECT preset, signal_id, epoch_us(created_at) - epoch_us(signalled_at) AS held_micros,
           last_price - if(preset = 'label', round(signal_price, 2), round(signal_price)) AS points
    FROM forward_quotes, presets
    WHERE points <= -stop OR points >= target
    QUALIFY row_number() OVER (PARTITION BY preset, signal_id ORDER BY created_at, quote_id) = 1
)
SELECT preset, underlying, coalesce(upper(signal_type), 'UNKNOWN') AS signal_type, count(*) AS signals,
       count(*) FILTER (points > 0) AS targets, count(*) FILTER (points < 0) AS stops,
       coalesce(sum(points), 0) AS total_points, targets / nullif(count(points), 0) AS hit_rate,
       avg(held_micros) / 1e6 AS mean_seconds
FROM testable_signals CROSS JOIN presets LEFT JOIN exits USING (preset, signal_id)
GROUP BY 1, 2, 3
