-- Each account's trades and reported profit by day.
-- uses: position_arrays, label_signals
WITH traded AS (
    SELECT account_id, recorded_at::DATE AS trade_date, count(*) AS trades, sum(points) AS points
    FROM journal_entries LEFT JOIN label_signals USING (signal_id)
    WHERE route_key = 3 AND account_id IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT account_id, observed_at::DATE AS trade_date, len(elements)::INT AS positions,
           coalesce(
               list_sum(list_transform(elements, lambda e: try_cast(e ->> '$.realizedProfit' AS DECIMAL(38, 2)))), 0
           ) AS realized_profit
    FROM position_arrays
    WHERE succeeded AND elements IS NOT NULL AND account_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, trade_date ORDER BY observed_at DESC, observation_id DESC) = 1
)
SELECT account_id, trade_date, coalesce(trades, 0) AS trades, coalesce(points, 0) AS backtest_points, positions,
       realized_profit
FROM traded FULL JOIN reported USING (account_id, trade_date)
