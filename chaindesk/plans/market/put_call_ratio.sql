-- The put-to-call ratios at every tick.
-- uses: tick_quotes
SELECT *, put_oi / nullif(call_oi, 0) AS oi_ratio, put_volume / nullif(call_volume, 0) AS volume_ratio,
       avg(oi_ratio) OVER (
           PARTITION BY underlying, expiry ORDER BY tick_at RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND CURRENT ROW
       ) AS smooth_oi_ratio
FROM (
    SELECT underlying, expiry, tick_at,
           coalesce(sum(oi) FILTER (side = 'ce' AND oi > 0), 0)::BIGINT AS call_oi,
           coalesce(sum(oi) FILTER (side = 'pe' AND oi > 0), 0)::BIGINT AS put_oi,
           coalesce(sum(volume) FILTER (side = 'ce' AND volume > 0), 0)::BIGINT AS call_volume,
           coalesce(sum(volume) FILTER (side = 'pe' AND volume > 0), 0)::BIGINT AS put_volume
    FROM tick_quotes
    GROUP BY ALL
)
