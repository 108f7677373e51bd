-- The latest quotes that meet a momentum rule at a tick.
-- uses: quote_pairs, judged_pairs
SELECT quote_id, underlying, expiry, strike, side, created_at, momentum_type AS signal_type, momentum_score AS score,
       last_price, price_pct, oi_pct, volume_pct, strike_offset, tick_at, strength
FROM judged_pairs
WHERE buildup OR burst
