-- The running profit of all exits.
-- uses: label_signals
WITH curve AS (
    SELECT *, row_number() OVER in_order AS trade_no, sum(points) OVER in_order AS equity,
           count(*) FILTER (result = 'TARGET') OVER in_order AS wins
    FROM label_signals
    WHERE result IS NOT NULL
    WINDOW in_order AS (ORDER BY exit_at, signal_id)
)
SELECT signal_id, trade_no, exit_at, points, equity,
       greatest(0, max(equity) OVER (ORDER BY trade_no)) - equity AS drawdown,
       count(*) FILTER (result = 'STOPLOSS') OVER (PARTITION BY wins ORDER BY trade_no) AS losing_streak
FROM curve
