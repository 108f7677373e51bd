-- The testable signals with their exits.
-- uses: testable_signals, label_signals
SELECT * FROM testable_signals JOIN label_signals USING (signal_id)
