-- Every trade with the last offer of its contract.
-- uses: complete_quotes
SELECT entry_id, s.signal_id, (epoch_us(recorded_at) - epoch_us(s.created_at)) / 1e6 AS delay_seconds,
       delay_seconds > 60 AS was_stale, q.quote_id, q.top_ask_price AS ask_price,
       (q.top_ask_price - s.last_price)::DECIMAL(21, 8) AS slippage
FROM journal_entries j
JOIN stored_signals s ON s.signal_id = j.signal_id
LEFT JOIN complete_quotes q
  ON q.underlying = s.underlying AND q.expiry = s.expiry AND q.strike = s.strike AND q.side = lower(s.side)
 AND q.top_ask_price > 0 AND q.created_at BETWEEN recorded_at - INTERVAL 600 SECOND AND recorded_at
WHERE route_key = 3 AND recorded_at IS NOT NULL AND s.underlying IS NOT NULL AND s.expiry IS NOT NULL
  AND s.strike IS NOT NULL AND s.created_at IS NOT NULL AND lower(s.side) IN ('ce', 'pe')
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY q.created_at DESC, q.quote_id DESC) = 1
