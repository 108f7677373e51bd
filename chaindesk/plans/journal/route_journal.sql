-- The book of every entry with a known route key.
SELECT entry_id, ['request', 'response', 'trade'][route_key] AS kind, account_id, signal_id, payload, recorded_at
FROM journal_entries
WHERE route_key IN (1, 2, 3)
