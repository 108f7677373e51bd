-- The listed pick of every poll under the daily cap.
-- uses: poll_gates
SELECT poll_id, signal_id, date_diff('second', created_at, polled_at)::INT AS seconds_ago, created_at, strike,
       signal_type, score, last_price, symbol, security_id
FROM poll_gates
WHERE security_id IS NOT NULL AND prior_trades <= 15
