-- Each contract's latest quote at every tick of its chain.
-- uses: quote_pairs
SELECT underlying, expiry, strike, side, tick_at, quote_id, prev_quote_id, last_price, oi,
       created_at < tick_at AS is_stale
FROM quote_pairs
