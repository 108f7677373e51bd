-- What each gate finds for every complete poll.
-- uses: fresh_signals, upsert_instruments, open_position_check
WITH picks AS (
    SELECT poll_id, signal_id, created_at, strike, side, signal_type, score, last_price,
           underlying || ' ' || upper(strftime(expiry, '%d %b')) || ' ' || trunc(strike)::BIGINT
           || if(lower(side) = 'pe', ' PUT', ' CALL') AS symbol
    FROM fresh_signals
    WHERE abs(strike_offset) IN (0, 50, 100, 150) AND last_price BETWEEN 30 AND 70
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY created_at DESC, score DESC NULLS LAST, signal_id) = 1
)
SELECT p.*, picks.* EXCLUDE (poll_id), security_id,
       polled_at::TIME < TIME '14:30:00' AS in_time,
       p.poll_id IN (SELECT poll_id FROM fresh_signals) AS any_fresh,
       (
           SELECT count(*) FROM journal_entries j
           WHERE j.route_key = 3 AND j.account_id = p.account_id
             AND j.recorded_at < p.polled_at AND j.recorded_at::DATE = p.polled_at::DATE
       ) AS prior_trades,
       (
           SELECT last(state ORDER BY observed_at, observation_id) FROM open_position_check c
           WHERE c.account_id = p.account_id AND c.observed_at <= p.polled_at
       ) AS state
FROM order_polls p
LEFT JOIN picks ON picks.poll_id = p.poll_id
LEFT JOIN upsert_instruments ON name = upper(symbol)
WHERE account_id IS NOT NULL AND underlying IS NOT NULL AND polled_at IS NOT NULL
