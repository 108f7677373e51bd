-- The stretches of unbroken quoting whose closing minute of silence lies a further minute behind the newest quote.
-- uses: complete_quotes
WITH ticks AS (
    SELECT underlying, expiry, created_at, count(*) AS quotes,
           created_at - lag(created_at) OVER (PARTITION BY underlying, expiry ORDER BY created_at) AS silence
    FROM complete_quotes
    GROUP BY underlying, expiry, created_at
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 60 SECOND) OVER (
        PARTITION BY underlying, expiry ORDER BY created_at
    ) AS stretch
    FROM ticks
)
SELECT underlying, expiry, min(created_at) AS quoted_from, max(created_at) AS silent_since,
       sum(quotes)::BIGINT AS quotes
FROM numbered
GROUP BY underlying, expiry, stretch
HAVING silent_since + INTERVAL 120 SECOND <= (SELECT date_trunc('millisecond', max(created_at)) FROM ticks)
