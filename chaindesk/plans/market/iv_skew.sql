-- The volatility of the 25-delta put less that of the 25-delta call.
-- uses: tick_quotes
WITH nearest AS (
    FROM tick_quotes
    WHERE iv > 0 AND delta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY underlying, expiry, tick_at, side ORDER BY abs(abs(delta) - 0.25), strike
    ) = 1
)
SELECT underlying, expiry, tick_at, c.strike AS call_strike, c.iv AS call_iv, p.strike AS put_strike, p.iv AS put_iv,
       (p.iv - c.iv)::DECIMAL(19, 8) AS skew
FROM nearest c JOIN nearest p USING (underlying, expiry, tick_at)
WHERE c.side = 'ce' AND p.side = 'pe'
