-- Five-minute bars per contract.
-- uses: tick_quotes
SELECT *, volume - lag(volume) OVER (
           PARTITION BY underlying, expiry, strike, side, bar_start::DATE ORDER BY bar_start
       ) AS volume_change
FROM (
    SELECT underlying, expiry, strike, side, time_bucket(INTERVAL 5 MINUTE, tick_at) AS bar_start,
           first(last_price ORDER BY tick_at) AS open_price, max(last_price) AS high_price,
           min(last_price) AS low_price, last(last_price ORDER BY tick_at) AS close_price, count(*) AS quotes,
           last(oi ORDER BY tick_at) AS oi, last(volume ORDER BY tick_at) AS volume
    FROM tick_quotes
    WHERE last_price > 0
    GROUP BY ALL
)
