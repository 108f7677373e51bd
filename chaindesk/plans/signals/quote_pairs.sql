-- Each contract's latest quote at every tick, beside the quote before it in that tick's lookback.
-- uses: lookback_windows
SELECT l.* EXCLUDE (recency), p.quote_id AS prev_quote_id, p.last_price AS prev_last_price, p.oi AS prev_oi,
       p.volume AS prev_volume, p.iv AS prev_iv
FROM (FROM lookback_windows WHERE recency = 1) l
LEFT JOIN (FROM lookback_windows WHERE recency = 2) p USING (underlying, expiry, strike, side, tick_at)
