-- The decision on every poll.
-- uses: poll_gates
SELECT poll_id,
       CASE WHEN p.account_id IS NULL OR p.underlying IS NULL OR p.polled_at IS NULL THEN 'INCOMPLETE'
            WHEN p.polled_at::TIME >= TIME '14:30:00' THEN 'PAST_CUTOFF'
            WHEN signal_id IS NULL THEN 'NO_SIGNAL'
            WHEN state = 'OPEN' THEN 'POSITION_OPEN'
            WHEN state = 'UNREADABLE' THEN 'POSITION_UNKNOWN'
            ELSE 'ORDER' END AS decision,
       signal_id, security_id,
       CASE WHEN decision = 'ORDER' THEN 75 END AS quantity,
       CASE WHEN decision = 'ORDER' THEN (last_price + 100)::DECIMAL(19, 6) END AS target_price,
       CASE WHEN decision = 'ORDER' THEN last_price::DECIMAL(19, 6) END AS stop_price
FROM order_polls p
LEFT JOIN (FROM poll_gates WHERE in_time AND security_id IS NOT NULL AND prior_trades <= 15) USING (poll_id)
