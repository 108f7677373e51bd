-- One alert for every signal with an exit.
-- uses: label_signals
SELECT signal_id, result, exit_quote_id, exit_at, exit_price FROM label_signals WHERE result IS NOT NULL
