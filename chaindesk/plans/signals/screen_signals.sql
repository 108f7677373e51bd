-- The tradable band and the optional screens on every stored signal.
SELECT signal_id,
       coalesce(abs(strike_offset) IN (0, 50, 100, 150) AND last_price BETWEEN 30 AND 70, false) AS in_band,
       coalesce(created_at::TIME > TIME '09:20:00', false) AS after_opening,
       coalesce(contains(upper(signal_type), 'BREAKOUT'), false) AS label_matches,
       in_band AND after_opening AND label_matches AS kept
FROM stored_signals
