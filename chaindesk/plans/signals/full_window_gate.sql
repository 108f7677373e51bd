-- The number of quotes at the lowest strike of every lookback window.
-- uses: lookback_windows
SELECT underlying, expiry, tick_at, strike AS lowest_strike, count(*) AS strike_rows, count(*) = 10 AS passes
FROM (FROM lookback_windows QUALIFY strike = min(strike) OVER (PARTITION BY underlying, expiry, tick_at))
GROUP BY ALL
