-- The call and put nearest the spot at every tick.
-- uses: tick_quotes
WITH usable AS (FROM tick_quotes WHERE last_price > 0 AND iv > 0 AND spot > 0)
SELECT underlying, expiry, tick_at, strike, c.spot, (c.last_price + p.last_price)::DECIMAL(19, 8) AS straddle_price,
       (c.iv + p.iv)::DOUBLE / 2 AS atm_iv, 100 * straddle_price::DOUBLE / c.spot AS implied_move_pct
FROM usable c JOIN usable p USING (underlying, expiry, tick_at, strike)
WHERE c.side = 'ce' AND p.side = 'pe'
QUALIFY row_number() OVER (PARTITION BY underlying, expiry, tick_at ORDER BY abs(strike - c.spot), strike) = 1
