-- Each underlying's trades of a day, taken one after the other.
-- uses: signal_outcomes, screen_signals
WITH RECURSIVE queue AS (
    SELECT underlying, created_at::DATE AS trade_date, signal_id, created_at, result, exit_at, points,
           row_number() OVER (ORDER BY created_at, score DESC NULLS LAST, signal_id) AS place
    FROM signal_outcomes JOIN screen_signals USING (signal_id)
    WHERE in_band AND created_at::TIME < TIME '14:30:00'
), successors AS (
    SELECT a.place, min(b.place) AS next_place
    FROM queue a JOIN queue b USING (underlying, trade_date)
    WHERE b.created_at > a.exit_at
    GROUP BY ALL
), taken AS (
    SELECT min(place) AS place, 1 AS trade_no FROM queue GROUP BY underlying, trade_date
    UNION ALL
    SELECT next_place, trade_no + 1 FROM taken JOIN successors USING (place) WHERE trade_no < 16
)
SELECT underlying, trade_date, trade_no, signal_id, created_at, result, exit_at, points
FROM taken JOIN queue USING (place)
