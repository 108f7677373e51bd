-- The momentum settings that are swept.
SELECT price::DECIMAL(6, 3) AS min_price_pct, oi::DECIMAL(6, 3) AS min_oi_pct, volume::BIGINT AS min_volume
FROM unnest([0.4, 0.8, 1.2, 2.0]) p(price), unnest([0.5, 1.0]) o(oi), unnest([500, 1000]) v(volume)
