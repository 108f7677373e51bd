-- The runs of each level within a day, with their first breach.
-- uses: support_resistance, complete_quotes
WITH spots AS (
    SELECT underlying, expiry, created_at AS tick_at, arg_max(spot, quote_id) AS spot
    FROM complete_quotes
    WHERE spot > 0
    GROUP BY ALL
), levels AS (
    SELECT underlying, expiry, tick_at, kind, if(kind = 'support', support, resistance) AS level_strike, spot,
           row_number() OVER (PARTITION BY underlying, expiry, kind ORDER BY tick_at)
           - row_number() OVER (PARTITION BY underlying, expiry, kind, level_strike ORDER BY tick_at) AS run
    FROM support_resistance LEFT JOIN spots USING (underlying, expiry, tick_at),
         (VALUES ('support'), ('resistance')) kinds(kind)
    WHERE level_strike IS NOT NULL
)
SELECT underlying, expiry, kind, min(tick_at) AS started_at, max(tick_at) AS ended_at, level_strike, count(*) AS ticks,
       min(tick_at) FILTER (if(kind = 'support', spot < level_strike, spot > level_strike)) AS breached_at
FROM levels
GROUP BY underlying, expiry, kind, tick_at::DATE, level_strike, run
