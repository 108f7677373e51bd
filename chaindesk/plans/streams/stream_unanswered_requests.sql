-- The requests without a response in the two minutes after them.
SELECT entry_id, account_id, signal_id, recorded_at, recorded_at + INTERVAL 120 SECOND AS deadline
FROM journal_entries q
WHERE route_key = 1 AND account_id IS NOT NULL AND signal_id IS NOT NULL AND recorded_at IS NOT NULL
  AND NOT EXISTS (
      FROM journal_entries a
      WHERE a.route_key = 2 AND a.account_id = q.account_id AND a.signal_id = q.signal_id
        AND a.recorded_at BETWEEN q.recorded_at AND q.recorded_at + INTERVAL 120 SECOND
  )
