-- The latest quotes that meet a rule of the breakout strategy at a tick.
-- uses: quote_pairs, judged_pairs
SELECT quote_id, underlying, expiry, strike, side, created_at, breakout_type AS signal_type, breakout_score AS score,
       last_price, price_pct, oi_pct, volume_pct, strike_offset, tick_at, support, resistance
FROM judged_pairs
WHERE breakout OR continuation OR reversal
