-- Every complete poll with each signal that is fresh for it.
SELECT poll_id, polled_at, s.*
FROM order_polls p JOIN stored_signals s ON s.underlying = p.underlying
WHERE account_id IS NOT NULL AND created_at BETWEEN polled_at - INTERVAL 60 SECOND AND polled_at
  AND emitted_at <= polled_at
