-- Each contract's latest quote and changes at its chain's newest tick, with the levels.
-- uses: quote_pairs, newest_ticks, support_resistance
SELECT underlying, expiry, strike, side, tick_at, quote_id, created_at, prev_quote_id, last_price, oi,
       support, resistance,
       if(prev_last_price != 0, (last_price - prev_last_price)::DOUBLE * 100 / prev_last_price, 0) AS price_pct,
       if(prev_oi != 0, (oi - prev_oi)::DOUBLE * 100 / prev_oi, 0) AS oi_pct,
       if(prev_volume != 0, (volume - prev_volume)::DOUBLE * 100 / prev_volume, 0) AS volume_pct,
       if(prev_iv != 0, (iv - prev_iv)::DOUBLE * 100 / prev_iv, 0) AS iv_pct
FROM quote_pairs
JOIN newest_ticks USING (underlying, expiry, tick_at)
JOIN support_resistance USING (underlying, expiry, tick_at)
