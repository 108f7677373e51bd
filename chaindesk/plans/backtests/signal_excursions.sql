-- The extremes and the close of each signal's remaining day.
-- uses: testable_signals, forward_quotes
SELECT signal_id, count(f.quote_id) AS path_quotes,
       max(f.last_price - signal_price)::DECIMAL(19, 8) AS best_points,
       first(f.created_at ORDER BY f.last_price DESC, f.created_at) AS best_at,
       min(f.last_price - signal_price)::DECIMAL(19, 8) AS worst_points,
       first(f.created_at ORDER BY f.last_price, f.created_at) AS worst_at,
       last(f.last_price - signal_price ORDER BY f.created_at, f.quote_id)::DECIMAL(19, 8) AS close_points
FROM testable_signals
LEFT JOIN (FROM forward_quotes WHERE last_price > 0 AND created_at > signalled_at) f USING (signal_id)
GROUP BY signal_id
