-- The signals that the late quotes add, remove or change.
-- uses: punctual_signals, replay_momentum_signals
SELECT coalesce(o.quote_id, n.quote_id) AS quote_id,
       CASE WHEN o.quote_id IS NULL THEN 'INSERT' WHEN n.quote_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change,
       o.score AS old_score, o.emitted_at AS old_emitted_at, n.score AS new_score, n.emitted_at AS new_emitted_at
FROM punctual_signals o FULL JOIN replay_momentum_signals n ON o.quote_id = n.quote_id
WHERE o.score IS DISTINCT FROM n.score OR o.emitted_at IS DISTINCT FROM n.emitted_at
