-- The put and the call with the most open interest at every tick.
-- uses: lookback_windows
SELECT underlying, expiry, tick_at,
       max(strike) FILTER (side = 'pe') AS support, max(oi) FILTER (side = 'pe') AS support_oi,
       max(strike) FILTER (side = 'ce') AS resistance, max(oi) FILTER (side = 'ce') AS resistance_oi
FROM (
    FROM lookback_windows
    WHERE recency = 1
    QUALIFY row_number() OVER (PARTITION BY underlying, expiry, tick_at, side ORDER BY oi DESC NULLS LAST, strike) = 1
)
GROUP BY ALL
