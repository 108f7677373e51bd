-- The silences of over a minute between a chain's ticks of one day.
-- uses: complete_quotes
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       (floor(gap_seconds / 30) - 1)::INT AS missed_polls, gap_seconds > 600 AS breaks_lookback
FROM (
    SELECT underlying, expiry, lag(created_at) OVER (PARTITION BY underlying, expiry ORDER BY created_at) AS gap_start,
           created_at AS gap_end
    FROM complete_quotes
)
WHERE gap_start::DATE = gap_end::DATE AND gap_seconds > 60
